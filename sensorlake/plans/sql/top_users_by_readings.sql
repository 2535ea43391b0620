WITH u AS (
  SELECT "user", count(*) AS readings FROM accelerometer_landing WHERE "user" IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, "user") AS INTEGER) AS rank, "user", readings,
  readings / (SELECT count(*) FROM accelerometer_landing) AS share
FROM u ORDER BY readings DESC, "user" LIMIT 10
