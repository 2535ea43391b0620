SELECT "user", "timestamp", x, y, z, count(*) AS copies
FROM accelerometer_landing GROUP BY ALL
