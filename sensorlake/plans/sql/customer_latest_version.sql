SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST,
      (sharewithresearchasofdate IS NOT NULL) DESC, registrationdate DESC NULLS LAST,
      customername DESC NULLS LAST, phone DESC NULLS LAST, birthday DESC NULLS LAST,
      serialnumber DESC NULLS LAST, sharewithresearchasofdate DESC NULLS LAST,
      sharewithpublicasofdate DESC NULLS LAST, sharewithfriendsasofdate DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM customer_landing WHERE email IS NOT NULL)
  ) WHERE rn = 1
