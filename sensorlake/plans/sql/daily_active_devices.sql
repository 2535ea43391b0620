WITH ct AS (
  SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL
), atr AS (
  SELECT a.* FROM accelerometer_landing a JOIN ct ON a."user" = ct.email
), cc AS (
  SELECT DISTINCT * FROM ct WHERE email IN (SELECT "user" FROM accelerometer_landing)
), st AS (
  SELECT s.* FROM step_trainer_landing s JOIN cc ON s.serialnumber = cc.serialnumber
), ml AS (
  SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a."user", a.x, a.y, a.z
  FROM st s JOIN atr a ON a."timestamp" = s.sensorreadingtime
), d AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor((sensorreadingtime) / 86400000.0) AS INTEGER) AS DATE) AS day, serialnumber, NULL AS u, 0 AS kind FROM step_trainer_landing WHERE sensorreadingtime IS NOT NULL
  UNION ALL SELECT CAST(DATE '1970-01-01' + CAST(floor((sensorreadingtime) / 86400000.0) AS INTEGER) AS DATE), serialnumber, NULL, 1 FROM st WHERE sensorreadingtime IS NOT NULL
  UNION ALL SELECT CAST(DATE '1970-01-01' + CAST(floor(("timestamp") / 86400000.0) AS INTEGER) AS DATE), NULL, "user", 2 FROM accelerometer_landing WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT CAST(DATE '1970-01-01' + CAST(floor(("timestamp") / 86400000.0) AS INTEGER) AS DATE), NULL, "user", 3 FROM atr WHERE "timestamp" IS NOT NULL
)
SELECT day,
  count(DISTINCT serialnumber) FILTER (WHERE kind = 0) AS devices,
  count(DISTINCT serialnumber) FILTER (WHERE kind = 1) AS trusted_devices,
  count(DISTINCT u) FILTER (WHERE kind = 2) AS users,
  count(DISTINCT u) FILTER (WHERE kind = 3) AS trusted_users
FROM d GROUP BY day
