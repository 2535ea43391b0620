SELECT 'customername' AS column_name, count(*) AS row_count, count(*) - count(customername) AS null_count, count(DISTINCT customername) AS distinct_count FROM customer_landing
UNION ALL SELECT 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count, count(DISTINCT email) AS distinct_count FROM customer_landing
UNION ALL SELECT 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count, count(DISTINCT phone) AS distinct_count FROM customer_landing
UNION ALL SELECT 'birthday' AS column_name, count(*) AS row_count, count(*) - count(birthday) AS null_count, count(DISTINCT birthday) AS distinct_count FROM customer_landing
UNION ALL SELECT 'serialnumber' AS column_name, count(*) AS row_count, count(*) - count(serialnumber) AS null_count, count(DISTINCT serialnumber) AS distinct_count FROM customer_landing
UNION ALL SELECT 'registrationdate' AS column_name, count(*) AS row_count, count(*) - count(registrationdate) AS null_count, count(DISTINCT registrationdate) AS distinct_count FROM customer_landing
UNION ALL SELECT 'lastupdatedate' AS column_name, count(*) AS row_count, count(*) - count(lastupdatedate) AS null_count, count(DISTINCT lastupdatedate) AS distinct_count FROM customer_landing
UNION ALL SELECT 'sharewithresearchasofdate' AS column_name, count(*) AS row_count, count(*) - count(sharewithresearchasofdate) AS null_count, count(DISTINCT sharewithresearchasofdate) AS distinct_count FROM customer_landing
UNION ALL SELECT 'sharewithpublicasofdate' AS column_name, count(*) AS row_count, count(*) - count(sharewithpublicasofdate) AS null_count, count(DISTINCT sharewithpublicasofdate) AS distinct_count FROM customer_landing
UNION ALL SELECT 'sharewithfriendsasofdate' AS column_name, count(*) AS row_count, count(*) - count(sharewithfriendsasofdate) AS null_count, count(DISTINCT sharewithfriendsasofdate) AS distinct_count FROM customer_landing
