SELECT * FROM customer_landing WHERE sharewithpublicasofdate IS NOT NULL
