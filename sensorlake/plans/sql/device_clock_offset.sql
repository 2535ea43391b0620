WITH owners AS (
    SELECT DISTINCT serialnumber, email FROM customer_landing
    WHERE sharewithresearchasofdate IS NOT NULL AND email IN (SELECT "user" FROM accelerometer_landing)
), offsets AS (
    SELECT s.serialnumber, p."timestamp" - s.sensorreadingtime AS d, count(*) AS n
    FROM (SELECT DISTINCT serialnumber, sensorreadingtime FROM step_trainer_landing) s
    JOIN owners o ON s.serialnumber = o.serialnumber
    JOIN (SELECT DISTINCT "user", "timestamp" FROM accelerometer_landing) p ON p."user" = o.email
    WHERE p."timestamp" - s.sensorreadingtime BETWEEN -1000 AND 1000
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY serialnumber ORDER BY n DESC, abs(d), d) AS place,
        sum(CASE WHEN d = 0 THEN n ELSE 0 END) OVER (PARTITION BY serialnumber) AS at_zero
    FROM offsets
)
SELECT serialnumber, d AS offset_ms, n AS pairs_at_offset, CAST(at_zero AS BIGINT) AS pairs_at_zero
FROM ranked WHERE place = 1
