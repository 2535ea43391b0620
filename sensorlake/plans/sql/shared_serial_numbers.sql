WITH o AS (
  SELECT serialnumber, count(DISTINCT email) AS emails,
    count(DISTINCT CASE WHEN sharewithresearchasofdate IS NOT NULL THEN email END) AS consenting_emails
  FROM customer_landing WHERE email IS NOT NULL AND serialnumber IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT email) >= 2
)
SELECT o.*, (SELECT count(*) FROM step_trainer_landing s WHERE s.serialnumber = o.serialnumber) AS step_readings FROM o
