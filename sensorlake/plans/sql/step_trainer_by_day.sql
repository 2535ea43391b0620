WITH ct AS (
  SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL
), cc AS (
  SELECT DISTINCT * FROM ct WHERE email IN (SELECT "user" FROM accelerometer_landing)
), st AS (
  SELECT s.* FROM step_trainer_landing s JOIN cc ON s.serialnumber = cc.serialnumber
)
SELECT sensorreadingtime, serialnumber, distancefromobject,
  CAST(DATE '1970-01-01' + CAST(floor(sensorreadingtime / 86400000.0) AS INTEGER) AS DATE) AS reading_day
FROM st
