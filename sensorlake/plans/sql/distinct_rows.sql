SELECT DISTINCT sharewithpublicasofdate, sharewithfriendsasofdate FROM customer_landing
