SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a."user", a.x, a.y, a.z FROM step_trainer_landing s JOIN accelerometer_landing a ON a."timestamp" = s.sensorreadingtime
