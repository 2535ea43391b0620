SELECT a."user", a."timestamp", a.x, a.y, a.z, c.customername FROM accelerometer_landing a JOIN customer_landing c ON a."user" = c.email
