SELECT "user", CAST(DATE '1970-01-01' + CAST(floor(("timestamp") / 86400000.0) AS INTEGER) AS DATE) AS day, count(*) AS readings,
  avg(CAST(x AS DOUBLE)) AS mean_x, avg(CAST(y AS DOUBLE)) AS mean_y, avg(CAST(z AS DOUBLE)) AS mean_z,
  avg(sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z)) AS mean_magnitude
FROM accelerometer_landing WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
