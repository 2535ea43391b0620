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
)
SELECT * FROM atr
