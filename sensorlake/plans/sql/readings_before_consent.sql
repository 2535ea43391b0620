WITH c AS (
  SELECT email, min(sharewithresearchasofdate) AS consent_from FROM customer_landing
  WHERE email IS NOT NULL AND sharewithresearchasofdate IS NOT NULL GROUP BY 1
)
SELECT c.email, c.consent_from, count(*) AS readings,
  count(*) FILTER (WHERE a."timestamp" < c.consent_from) AS before_consent
FROM accelerometer_landing a JOIN c ON a."user" = c.email GROUP BY 1, 2
