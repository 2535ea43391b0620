SELECT email, valid_from,
    lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to, consenting, research_from
  FROM (
    SELECT email, lastupdatedate AS valid_from,
      bool_or(sharewithresearchasofdate IS NOT NULL) AS consenting,
      min(sharewithresearchasofdate) AS research_from
    FROM customer_landing WHERE email IS NOT NULL AND lastupdatedate IS NOT NULL GROUP BY 1, 2
  )
