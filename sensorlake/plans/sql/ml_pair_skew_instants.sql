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
), s AS (
  SELECT sensorreadingtime AS t, count(*) AS n FROM st GROUP BY 1
), a AS (
  SELECT "timestamp" AS t, count(*) AS n FROM atr GROUP BY 1
), p AS (
  SELECT s.t AS instant, s.n AS step_rows, a.n AS accel_rows, s.n * a.n AS pairs FROM s JOIN a USING (t)
)
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, instant) AS INTEGER) AS rank, instant, step_rows, accel_rows, pairs
FROM p ORDER BY pairs DESC, instant LIMIT 20
