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
), lv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST,
      (sharewithresearchasofdate IS NOT NULL) DESC, registrationdate DESC NULLS LAST,
      customername DESC NULLS LAST, phone DESC NULLS LAST, birthday DESC NULLS LAST,
      serialnumber DESC NULLS LAST, sharewithresearchasofdate DESC NULLS LAST,
      sharewithpublicasofdate DESC NULLS LAST, sharewithfriendsasofdate DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM customer_landing WHERE email IS NOT NULL)
  ) WHERE rn = 1
), w AS (
  SELECT email FROM lv
  WHERE sharewithresearchasofdate IS NULL
    AND email IN (SELECT email FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL)
), at2 AS (
  SELECT * FROM atr WHERE "user" NOT IN (SELECT email FROM w)
), ws AS (
  SELECT DISTINCT serialnumber FROM cc WHERE email IN (SELECT email FROM w) AND serialnumber IS NOT NULL
), st2 AS (
  SELECT * FROM st WHERE serialnumber NOT IN (SELECT serialnumber FROM ws)
)
SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a."user", a.x, a.y, a.z
FROM st2 s JOIN at2 a ON a."timestamp" = s.sensorreadingtime
