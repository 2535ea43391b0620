SELECT * FROM customer_landing
