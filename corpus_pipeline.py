"""From raw documents to the shards of a training corpus, stage by stage.

Each stage is a function of (spark, docs, folder) that returns the documents it
keeps.  `run` writes every stage's result as Parquet in the cluster's shared
folder and reads it again for the next one, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import benchmark_search, mixing, near_duplicates, sharding, toxicity
from sensorlake.runtime import read_table_file, written


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones calls toxic."""
    return toxicity.drop_toxic(docs, read_table_file(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return benchmark_search.drop_contaminated(docs, read_table_file(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that each source has its share of the words."""
    return mixing.repeat_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's `documents`."""
    docs = read_table_file(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
