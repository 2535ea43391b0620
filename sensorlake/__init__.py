"""sensorlake: consent-filtered sensor data lake jobs on Spark.

Customer records, phone accelerometer readings and step-trainer readings land
as JSON.  The jobs keep the records of customers who agreed to share their
data for research, link them to their devices' readings, align the two
sensor feeds by time into a training table, record data-quality results and
publish each zone (landing, trusted, curated) as a catalog table.

Everything is expressed with the DataFrame, SQL and Structured Streaming
APIs so that Catalyst plans each job from scan to sink.
"""

__version__ = "0.1.0"
