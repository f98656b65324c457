"""Training corpus from raw documents, in five stages.

Toxic documents go first, then near-duplicates of others, then documents that contain
benchmark items. What is left is mixed to the sources' target weights and put into
shards. Each stage takes ``(spark, docs, sf_dir)``, with ``docs`` as the stage before
left them and ``sf_dir`` the folder of the other tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.config import run_folder
from roomledger.llm import contamination, mixing, near_duplicates, sharding, toxicity
from roomledger.sources.tables import read_table


#: Documents that a Python task gets at once; they can be long, and each worker holds what it gets.
BATCH_DOCS = 1_000


def _short_batches(spark: SparkSession) -> None:
    """Bound the session's Arrow batches to ``BATCH_DOCS`` rows; a lower bound of its own stays."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_DOCS:
        spark.conf.set(rows, BATCH_DOCS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    _short_batches(spark)
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, overlap of 80 % or more)."""
    _short_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    _short_batches(spark)
    return contamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; a document taken twice is two rows."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written to shared storage before the next reads it."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
