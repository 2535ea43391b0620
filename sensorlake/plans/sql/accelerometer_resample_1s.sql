SELECT "user", "timestamp" - ((("timestamp" % 1000) + 1000) % 1000) AS second_start, count(*) AS readings,
  avg(CAST(x AS DOUBLE)) AS mean_x, avg(CAST(y AS DOUBLE)) AS mean_y, avg(CAST(z AS DOUBLE)) AS mean_z
FROM accelerometer_landing WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
