WITH sp AS (
  SELECT email AS s FROM customer_landing WHERE email IS NOT NULL
  UNION SELECT "user" FROM accelerometer_landing WHERE "user" IS NOT NULL
), n AS (
  SELECT lower(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS norm, count(*) AS spellings FROM sp GROUP BY 1 HAVING count(*) >= 2
), c AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS norm, count(*) AS k FROM customer_landing WHERE email IS NOT NULL GROUP BY 1
), r AS (
  SELECT lower(regexp_replace("user", '^\s+|\s+$', '', 'g')) AS norm, count(*) AS k FROM accelerometer_landing WHERE "user" IS NOT NULL GROUP BY 1
)
SELECT n.norm, n.spellings, coalesce(c.k, 0) AS customer_rows, coalesce(r.k, 0) AS readings
FROM n LEFT JOIN c USING (norm) LEFT JOIN r USING (norm)
