"""Writes into parts of a table leave the other parts alone."""

from pyspark.sql import functions as F

from sensorlake.plans.pipeline import ZoneStore
from sensorlake.sinks.files import write_dataset
from sensorlake.sinks.upsert import create_bucketed, upsert


def test_small_upsert_keeps_other_rows_and_files(spark):
    store = ZoneStore.fresh(spark, "upsert")
    table = (store.database, "people")
    people = spark.range(1000).select(F.concat(F.lit("u"), "id").alias("email"), F.lit(1).alias("version"))
    create_bucketed(people, table, store.path("people"), "email", buckets=16)
    before = set(spark.table(".".join(table)).inputFiles())
    assert len(before) == 16  # one file in each bucket
    changes = spark.createDataFrame([("u7", 2), ("new", 2)], "email string, version int")
    for _ in range(2):  # the second time changes nothing more
        upsert(spark, changes, table, "email", primary=["version"])
    after = spark.table(".".join(table))
    assert after.count() == 1001
    assert {r["email"] for r in after.where("version = 2").collect()} == {"u7", "new"}
    assert len(before - set(after.inputFiles())) <= 2


def test_number_of_buckets_follows_the_rows(spark, monkeypatch):
    from sensorlake.sinks import upsert as module

    monkeypatch.setattr(module, "ROWS_PER_BUCKET", 10)
    store = ZoneStore.fresh(spark, "upsert")
    table = (store.database, "people")
    people = spark.range(2000).select(F.col("id").cast("string").alias("email"), F.lit(1).alias("version"))
    create_bucketed(people, table, store.path("people"), "email")
    before = set(spark.table(".".join(table)).inputFiles())
    upsert(spark, people.limit(5).withColumn("version", F.lit(2)), table, "email", primary=["version"])
    after = spark.table(".".join(table))
    assert after.where("version = 2").count() == 5 and after.count() == 2000
    assert len(before) > 150 and len(before - set(after.inputFiles())) <= 5


def test_zone_is_laid_out_by_its_partition_columns(spark):
    store = ZoneStore.fresh(spark, "zones", partition_by={"step_trainer_trusted": ["serialnumber"]})
    steps = spark.range(0, 100, 1, 10).select(F.col("id").alias("sensorreadingtime"), (F.col("id") % 4).cast("string").alias("serialnumber"))
    published = store.publish_zone("step_trainer_trusted", steps)
    assert published.count() == 100
    assert len(published.inputFiles()) == 4


def test_rows_are_written_where_they_are(spark, scratch):
    """Without gathering, each task writes its own file and nothing is shuffled."""
    rows = spark.range(0, 400, numPartitions=4).selectExpr("id", "id % 2 AS day")
    for gather, files in ((True, 2), (False, 8)):
        write_dataset(rows, f"{scratch}/{gather}", fmt="parquet", partition_by=["day"], gather=gather)
        table = spark.read.parquet(f"{scratch}/{gather}")
        assert len(table.inputFiles()) == files
        assert sorted(r["id"] for r in table.collect()) == list(range(400))
