SELECT serialnumber, CAST(DATE '1970-01-01' + CAST(floor((sensorreadingtime) / 86400000.0) AS INTEGER) AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE distancefromobject >= 0) AS valid,
  min(distancefromobject) FILTER (WHERE distancefromobject >= 0) AS min_distance,
  max(distancefromobject) FILTER (WHERE distancefromobject >= 0) AS max_distance,
  avg(CAST(distancefromobject AS DOUBLE)) FILTER (WHERE distancefromobject >= 0) AS mean_distance
FROM step_trainer_landing WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL GROUP BY 1, 2
