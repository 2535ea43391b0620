WITH r AS (
  SELECT serialnumber AS k, sensorreadingtime AS t, distancefromobject AS d FROM step_trainer_landing WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL
), m AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 30000 THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY k ORDER BY t)
), g AS (
  SELECT *, sum(new) OVER (PARTITION BY k ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m
)
SELECT k AS serialnumber, min(t) AS session_start, max(t) AS session_end, count(*) AS readings,
  avg(CAST(d AS DOUBLE)) FILTER (WHERE d >= 0) AS mean_distance FROM g GROUP BY k, sid
