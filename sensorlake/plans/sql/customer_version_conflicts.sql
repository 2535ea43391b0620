WITH v AS (SELECT DISTINCT * FROM customer_landing WHERE email IS NOT NULL)
SELECT email, count(*) AS versions, count(sharewithresearchasofdate) AS consenting_versions,
  min(lastupdatedate) AS first_update, max(lastupdatedate) AS last_update,
  (count(sharewithresearchasofdate) > 0 AND count(sharewithresearchasofdate) < count(*)) AS consent_changed
FROM v GROUP BY email HAVING count(*) >= 2
