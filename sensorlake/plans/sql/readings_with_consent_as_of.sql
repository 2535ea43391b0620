WITH h AS (
  SELECT email, valid_from,
    lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to, consenting, research_from
  FROM (
    SELECT email, lastupdatedate AS valid_from,
      bool_or(sharewithresearchasofdate IS NOT NULL) AS consenting,
      min(sharewithresearchasofdate) AS research_from
    FROM customer_landing WHERE email IS NOT NULL AND lastupdatedate IS NOT NULL GROUP BY 1, 2
  )
)
SELECT r."user", r."timestamp", r.x, r.y, r.z, h.valid_from AS version_from, coalesce(h.consenting, false) AS consenting
FROM accelerometer_landing r
JOIN (SELECT DISTINCT email FROM h) e ON r."user" = e.email
LEFT JOIN h ON h.email = r."user" AND h.valid_from <= r."timestamp" AND (h.valid_to IS NULL OR r."timestamp" < h.valid_to)
WHERE r."timestamp" IS NOT NULL
