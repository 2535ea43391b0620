WITH r AS (
  SELECT "user" AS k, "timestamp" AS t FROM accelerometer_landing WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL
), m AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 30000 THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY k ORDER BY t)
), g AS (
  SELECT *, sum(new) OVER (PARTITION BY k ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m
)
SELECT k AS "user", min(t) AS session_start, max(t) AS session_end, count(*) AS readings,
  max(t) - min(t) AS duration_ms FROM g GROUP BY k, sid
