WITH r AS (
  SELECT DISTINCT email, serialnumber FROM customer_landing
  WHERE email IS NOT NULL AND sharewithresearchasofdate IS NOT NULL AND serialnumber IS NOT NULL
    AND email NOT IN (SELECT "user" FROM accelerometer_landing WHERE "user" IS NOT NULL)
), sc AS (
  SELECT serialnumber, count(*) AS n FROM step_trainer_landing WHERE serialnumber IS NOT NULL GROUP BY 1
)
SELECT r.email, count(*) AS serials, CAST(coalesce(sum(sc.n), 0) AS BIGINT) AS step_readings
FROM r LEFT JOIN sc USING (serialnumber) GROUP BY r.email HAVING count(sc.n) > 0
