SELECT *, CAST(floor(sensorreadingtime / 86400000.0) AS BIGINT) AS day_number FROM step_trainer_landing
