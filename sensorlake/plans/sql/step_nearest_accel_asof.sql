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
), o AS (
  SELECT DISTINCT serialnumber, email FROM cc
), ad AS (
  SELECT DISTINCT * FROM atr
), k AS (
  SELECT DISTINCT sensorreadingtime, serialnumber FROM st
), c AS (
  SELECT k.sensorreadingtime AS kt, k.serialnumber AS ks, ad."user", ad."timestamp", ad.x, ad.y, ad.z,
    row_number() OVER (PARTITION BY k.sensorreadingtime, k.serialnumber
      ORDER BY ad."timestamp" DESC, ad."user", ad.x NULLS FIRST, ad.y NULLS FIRST, ad.z NULLS FIRST) AS rn
  FROM k JOIN o ON o.serialnumber = k.serialnumber
  JOIN ad ON ad."user" = o.email AND ad."timestamp" BETWEEN k.sensorreadingtime - 1000 AND k.sensorreadingtime
)
SELECT st.sensorreadingtime, st.serialnumber, st.distancefromobject, c."user", c."timestamp", c.x, c.y, c.z
FROM st LEFT JOIN c ON c.rn = 1 AND c.kt = st.sensorreadingtime AND c.ks = st.serialnumber
