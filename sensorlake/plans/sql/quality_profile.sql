WITH ct AS (
  SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL
), atr AS (
  SELECT a.* FROM accelerometer_landing a JOIN ct ON a."user" = ct.email
), cc AS (
  SELECT DISTINCT * FROM ct WHERE email IN (SELECT "user" FROM accelerometer_landing)
), st AS (
  SELECT s.* FROM step_trainer_landing s JOIN cc ON s.serialnumber = cc.serialnumber
), ml AS (
  SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a."user", a.x, a.y, a.z
  FROM st s JOIN atr a ON a."timestamp" = s.sensorreadingtime
)
SELECT 'customer_trusted' AS table_name, 'customername' AS column_name, count(*) AS row_count, count(*) - count("customername") AS null_count, count(DISTINCT "customername") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count("email") AS null_count, count(DISTINCT "email") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count("phone") AS null_count, count(DISTINCT "phone") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'birthday' AS column_name, count(*) AS row_count, count(*) - count("birthday") AS null_count, count(DISTINCT "birthday") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'serialnumber' AS column_name, count(*) AS row_count, count(*) - count("serialnumber") AS null_count, count(DISTINCT "serialnumber") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'registrationdate' AS column_name, count(*) AS row_count, count(*) - count("registrationdate") AS null_count, count(DISTINCT "registrationdate") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'lastupdatedate' AS column_name, count(*) AS row_count, count(*) - count("lastupdatedate") AS null_count, count(DISTINCT "lastupdatedate") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'sharewithresearchasofdate' AS column_name, count(*) AS row_count, count(*) - count("sharewithresearchasofdate") AS null_count, count(DISTINCT "sharewithresearchasofdate") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'sharewithpublicasofdate' AS column_name, count(*) AS row_count, count(*) - count("sharewithpublicasofdate") AS null_count, count(DISTINCT "sharewithpublicasofdate") AS distinct_count FROM ct
UNION ALL SELECT 'customer_trusted' AS table_name, 'sharewithfriendsasofdate' AS column_name, count(*) AS row_count, count(*) - count("sharewithfriendsasofdate") AS null_count, count(DISTINCT "sharewithfriendsasofdate") AS distinct_count FROM ct
UNION ALL SELECT 'accelerometer_trusted' AS table_name, 'user' AS column_name, count(*) AS row_count, count(*) - count("user") AS null_count, count(DISTINCT "user") AS distinct_count FROM atr
UNION ALL SELECT 'accelerometer_trusted' AS table_name, 'timestamp' AS column_name, count(*) AS row_count, count(*) - count("timestamp") AS null_count, count(DISTINCT "timestamp") AS distinct_count FROM atr
UNION ALL SELECT 'accelerometer_trusted' AS table_name, 'x' AS column_name, count(*) AS row_count, count(*) - count("x") AS null_count, count(DISTINCT "x") AS distinct_count FROM atr
UNION ALL SELECT 'accelerometer_trusted' AS table_name, 'y' AS column_name, count(*) AS row_count, count(*) - count("y") AS null_count, count(DISTINCT "y") AS distinct_count FROM atr
UNION ALL SELECT 'accelerometer_trusted' AS table_name, 'z' AS column_name, count(*) AS row_count, count(*) - count("z") AS null_count, count(DISTINCT "z") AS distinct_count FROM atr
UNION ALL SELECT 'customer_curated' AS table_name, 'customername' AS column_name, count(*) AS row_count, count(*) - count("customername") AS null_count, count(DISTINCT "customername") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count("email") AS null_count, count(DISTINCT "email") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count("phone") AS null_count, count(DISTINCT "phone") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'birthday' AS column_name, count(*) AS row_count, count(*) - count("birthday") AS null_count, count(DISTINCT "birthday") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'serialnumber' AS column_name, count(*) AS row_count, count(*) - count("serialnumber") AS null_count, count(DISTINCT "serialnumber") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'registrationdate' AS column_name, count(*) AS row_count, count(*) - count("registrationdate") AS null_count, count(DISTINCT "registrationdate") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'lastupdatedate' AS column_name, count(*) AS row_count, count(*) - count("lastupdatedate") AS null_count, count(DISTINCT "lastupdatedate") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'sharewithresearchasofdate' AS column_name, count(*) AS row_count, count(*) - count("sharewithresearchasofdate") AS null_count, count(DISTINCT "sharewithresearchasofdate") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'sharewithpublicasofdate' AS column_name, count(*) AS row_count, count(*) - count("sharewithpublicasofdate") AS null_count, count(DISTINCT "sharewithpublicasofdate") AS distinct_count FROM cc
UNION ALL SELECT 'customer_curated' AS table_name, 'sharewithfriendsasofdate' AS column_name, count(*) AS row_count, count(*) - count("sharewithfriendsasofdate") AS null_count, count(DISTINCT "sharewithfriendsasofdate") AS distinct_count FROM cc
UNION ALL SELECT 'step_trainer_trusted' AS table_name, 'sensorreadingtime' AS column_name, count(*) AS row_count, count(*) - count("sensorreadingtime") AS null_count, count(DISTINCT "sensorreadingtime") AS distinct_count FROM st
UNION ALL SELECT 'step_trainer_trusted' AS table_name, 'serialnumber' AS column_name, count(*) AS row_count, count(*) - count("serialnumber") AS null_count, count(DISTINCT "serialnumber") AS distinct_count FROM st
UNION ALL SELECT 'step_trainer_trusted' AS table_name, 'distancefromobject' AS column_name, count(*) AS row_count, count(*) - count("distancefromobject") AS null_count, count(DISTINCT "distancefromobject") AS distinct_count FROM st
UNION ALL SELECT 'machine_learning_curated' AS table_name, 'sensorreadingtime' AS column_name, count(*) AS row_count, count(*) - count("sensorreadingtime") AS null_count, count(DISTINCT "sensorreadingtime") AS distinct_count FROM ml
UNION ALL SELECT 'machine_learning_curated' AS table_name, 'serialnumber' AS column_name, count(*) AS row_count, count(*) - count("serialnumber") AS null_count, count(DISTINCT "serialnumber") AS distinct_count FROM ml
UNION ALL SELECT 'machine_learning_curated' AS table_name, 'distancefromobject' AS column_name, count(*) AS row_count, count(*) - count("distancefromobject") AS null_count, count(DISTINCT "distancefromobject") AS distinct_count FROM ml
UNION ALL SELECT 'machine_learning_curated' AS table_name, 'user' AS column_name, count(*) AS row_count, count(*) - count("user") AS null_count, count(DISTINCT "user") AS distinct_count FROM ml
UNION ALL SELECT 'machine_learning_curated' AS table_name, 'x' AS column_name, count(*) AS row_count, count(*) - count("x") AS null_count, count(DISTINCT "x") AS distinct_count FROM ml
UNION ALL SELECT 'machine_learning_curated' AS table_name, 'y' AS column_name, count(*) AS row_count, count(*) - count("y") AS null_count, count(DISTINCT "y") AS distinct_count FROM ml
UNION ALL SELECT 'machine_learning_curated' AS table_name, 'z' AS column_name, count(*) AS row_count, count(*) - count("z") AS null_count, count(DISTINCT "z") AS distinct_count FROM ml
