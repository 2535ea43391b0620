SELECT serialnumber, count(*) AS readings, min(sensorreadingtime) AS first_time, max(sensorreadingtime) AS last_time,
  lower(regexp_replace(serialnumber, '^\s+|\s+$', '', 'g')) IN (SELECT lower(regexp_replace(serialnumber, '^\s+|\s+$', '', 'g')) FROM customer_landing WHERE serialnumber IS NOT NULL) AS near_match
FROM step_trainer_landing
WHERE serialnumber IS NOT NULL AND serialnumber NOT IN (SELECT serialnumber FROM customer_landing WHERE serialnumber IS NOT NULL)
GROUP BY serialnumber
