SELECT "user", "timestamp",
  count(DISTINCT coalesce(CAST(x AS VARCHAR), '~') || '|' || coalesce(CAST(y AS VARCHAR), '~') || '|' || coalesce(CAST(z AS VARCHAR), '~')) AS variants,
  count(*) AS "rows"
FROM accelerometer_landing WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2 HAVING variants >= 2
