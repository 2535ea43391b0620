SELECT "user", count(*) AS readings, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  lower(regexp_replace("user", '^\s+|\s+$', '', 'g')) IN (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM customer_landing WHERE email IS NOT NULL) AS near_match
FROM accelerometer_landing
WHERE "user" IS NOT NULL AND "user" NOT IN (SELECT email FROM customer_landing WHERE email IS NOT NULL)
GROUP BY "user"
