WITH v AS (
  SELECT * FROM step_trainer_landing WHERE serialnumber IS NOT NULL AND distancefromobject >= 0
), s AS (
  SELECT serialnumber, avg(CAST(distancefromobject AS DOUBLE)) AS m, stddev_pop(CAST(distancefromobject AS DOUBLE)) AS sd FROM v GROUP BY 1
)
SELECT v.sensorreadingtime, v.serialnumber, v.distancefromobject, (v.distancefromobject - s.m) / s.sd AS z_score
FROM v JOIN s USING (serialnumber) WHERE s.sd > 0 AND abs(v.distancefromobject - s.m) > 3 * s.sd
