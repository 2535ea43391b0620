WITH s AS (
  SELECT email, bool_or(sharewithresearchasofdate IS NOT NULL) AS c FROM customer_landing WHERE email IS NOT NULL GROUP BY 1
), r AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor((a."timestamp") / 86400000.0) AS INTEGER) AS DATE) AS day,
    CASE WHEN s.c THEN 'consenting' WHEN s.email IS NOT NULL THEN 'registered' ELSE 'unknown' END AS status
  FROM accelerometer_landing a LEFT JOIN s ON a."user" = s.email WHERE a."timestamp" IS NOT NULL
)
SELECT day, status, count(*) AS readings FROM r GROUP BY ROLLUP (day, status)
