WITH e AS (
  SELECT email, min(registrationdate) AS reg, bool_or(sharewithresearchasofdate IS NOT NULL) AS consenting
  FROM customer_landing WHERE email IS NOT NULL GROUP BY 1
)
SELECT strftime(CAST(DATE '1970-01-01' + CAST(floor((reg) / 86400000.0) AS INTEGER) AS DATE), '%Y-%m') AS month, count(*) AS customers,
  count(*) FILTER (WHERE consenting) AS consenting, count(*) FILTER (WHERE consenting) / count(*) AS rate
FROM e WHERE reg IS NOT NULL GROUP BY 1
