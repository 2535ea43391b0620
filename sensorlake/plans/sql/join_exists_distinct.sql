SELECT DISTINCT c.* FROM customer_landing c JOIN accelerometer_landing a ON c.email = a."user"
