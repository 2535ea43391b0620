SELECT s.* FROM step_trainer_landing s JOIN customer_landing c ON s.serialnumber = c.serialnumber
