SELECT a.*, c.* FROM accelerometer_landing a JOIN customer_landing c ON a."user" = c.email
