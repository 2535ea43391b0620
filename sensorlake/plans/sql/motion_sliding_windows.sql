WITH r AS (
  SELECT "user", "timestamp" AS t,
    sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z) AS m
  FROM accelerometer_landing
  WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
), w AS (
  SELECT "user", (t - (((t % 60000) + 60000) % 60000)) - 60000 * k.k AS window_start, m
  FROM r, range(0, 5) AS k(k)
)
SELECT "user", window_start, count(*) AS readings, avg(m) AS mean_magnitude, max(m) AS max_magnitude
FROM w GROUP BY 1, 2
