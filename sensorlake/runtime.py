"""Where jobs keep their files, and how they read the given landing tables.

Zone outputs, checkpoints and lineage cuts go under the shared folder the
cluster names in ``spark.checkpoint.dir``.  A job never invents a local
temporary folder; when the setting is missing it stops with an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "")
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/sensorlake/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under `folder`."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order and types.

    Columns the frame lacks come back as typed nulls; extra columns are
    dropped.  Casts are `try_cast`, so a value that does not fit is null.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = df[f.name]
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_folder(spark)}/sensorlake/checkpoints")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` as a table in the shared folder: worked out once, and safe from lost executors."""
    path = f"{new_run_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
