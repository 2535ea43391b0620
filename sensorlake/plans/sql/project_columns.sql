SELECT z, "user", "timestamp" FROM accelerometer_landing
