"""The landing tables of one lake, read from a folder of Parquet tables.

``Landing(spark, folder)`` gives typed DataFrames of the three landing feeds
(conformed to their declared schemas), the raw delivered JSON lines and the
stored data-quality rules.  Each read is lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan of whatever a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.runtime import conform, read_table_file


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table_file(self.spark, self.folder, name)

    def customers(self) -> DataFrame:
        return conform(self.table("customer_landing"), schemas.CUSTOMER)

    def readings(self) -> DataFrame:
        return conform(self.table("accelerometer_landing"), schemas.ACCELEROMETER)

    def steps(self) -> DataFrame:
        return conform(self.table("step_trainer_landing"), schemas.STEP_TRAINER)

    def lines(self) -> DataFrame:
        return self.table("landing_lines")

    def rules(self) -> DataFrame:
        return self.table("quality_rules")
