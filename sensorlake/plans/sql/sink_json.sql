SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL
