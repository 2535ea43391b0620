WITH i AS (
  SELECT 'accelerometer' AS feed, "timestamp" AS t FROM accelerometer_landing
  UNION ALL SELECT 'step_trainer', sensorreadingtime FROM step_trainer_landing
)
SELECT feed, CASE WHEN t IS NULL THEN 'null' WHEN t <= 0 THEN 'non_positive'
  WHEN t < 100000000000 THEN 'seconds_scale' ELSE 'ok' END AS anomaly, count(*) AS "rows"
FROM i GROUP BY 1, 2
