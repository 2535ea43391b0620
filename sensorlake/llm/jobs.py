"""The corpus operators as jobs on a folder of tables.

Each job is a function of (spark, folder).  `documents`, `pages`, `labels`,
`benchmark` and `embeddings` are read as Parquet from the folder.  Tokenizer files are looked up
in the folder that TOKENIZER_DIR names, on the machine that starts the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import benchmark_search, host_quality, mixing, multi_index, near_duplicates, ranked_search, sharding, token_counts, token_files, toxicity, url_filter
from sensorlake.runtime import new_run_folder, read_table_file

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, end id 0 after each, and read back where each stands."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read_table_file(spark, folder, "documents"), path, _tokenizer())
    return token_files.read_token_files(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(read_table_file(spark, folder, "documents"), _tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and the verdict on it and its source."""
    return host_quality.judge(read_table_file(spark, folder, "documents").select("doc_id", "text", "source"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return benchmark_search.find_items(read_table_file(spark, folder, "documents"), read_table_file(spark, folder, "benchmark"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of nearly equal bytes."""
    docs = read_table_file(spark, folder, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.shard_documents(docs)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the least doc_id of its near-duplicate class."""
    return near_duplicates.near_duplicates(read_table_file(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all words takes of every document."""
    mixed = mixing.mix(read_table_file(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table_file(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def _held_out(doc_id: str) -> Column:
    """A quarter of all documents, which the classifier never sees the labels of."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on three quarters of the labels."""
    docs = read_table_file(spark, folder, "documents")
    labels = read_table_file(spark, folder, "labels").where(~_held_out("doc_id"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    return multi_index.nearest_neighbours(read_table_file(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(read_table_file(spark, folder, "documents"), read_table_file(spark, folder, "benchmark"))
