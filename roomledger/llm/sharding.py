"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a key, and a size-weighted sample of the keys tells where
to cut that order into ranges of equal weight. Ranges that turn out overfull are
cut again from a sample of their own. Neighbouring ranges then fill one shard.
Equal texts have neighbouring keys, so copies lie together in a shard, yet a group
of copies larger than a shard is spread over several.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.sources.tables import read_table

#: Bytes a record needs besides its text.
RECORD_OVERHEAD = 8
#: Ranges per shard; a shard's bytes differ from the mean by less than a range.
RANGES = 64
#: Sampled keys per range.
SAMPLES = 16
#: A range holds at most about this many bytes, however large the shards are.
RANGE_BYTES = 2**31
#: Low bits of the key that spread the copies of one text.
SPREAD = 2**24


def record_size() -> Column:
    """UTF-8 bytes of the text, none for NULL, plus the record's own."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def record_key() -> Column:
    """Sort key: a hash of the text, then one of the id in the low bits."""
    text = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    return text - F.pmod(text, F.lit(SPREAD)) + F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))


def range_of(bounds: np.ndarray, key: Column) -> Column:
    """Number of the range between ``bounds`` that a key falls into."""

    @F.pandas_udf("long")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right"))

    return find(key)


def _splitters(keyed: DataFrame, weight: float, salt: int) -> np.ndarray:
    """Keys that cut the rows into ranges of about ``weight`` bytes each.

    A row is drawn with a chance in proportion to its size, so every drawn row
    stands for the same number of bytes, or for its own if it has more.
    """
    step = weight / SAMPLES
    chance = F.pmod(F.xxhash64(F.lit(salt), "doc_id", "key"), F.lit(2**40)) / float(2**40)
    drawn = keyed.filter(chance * step < F.col("size")).select("key", "size").toPandas()
    drawn = drawn.sort_values("key")
    sums = np.cumsum(np.maximum(drawn["size"].to_numpy(float), step))
    ends = np.flatnonzero(np.diff(np.floor(sums / weight)) > 0) + 1
    return np.unique(drawn["key"].to_numpy(np.int64)[ends])


def _range_sums(keyed: DataFrame, bounds: np.ndarray) -> tuple[DataFrame, pd.DataFrame]:
    """The rows with their ``range`` between ``bounds``, and the bytes and rows of each range."""
    ranged = keyed.withColumn("range", range_of(bounds, F.col("key")))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return ranged, sums.toPandas().sort_values("range")


def plan_shards(keyed: DataFrame, shards: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Range bounds over ``keyed (doc_id, key, size)`` and each range's shard and first slot.

    Only sampled keys and sums per range reach the driver: RANGES x SAMPLES keys a
    shard, more only when shards are above RANGES x RANGE_BYTES.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    weight = max(1.0, min(total / (shards * RANGES), RANGE_BYTES))
    bounds = _splitters(keyed, weight, 0)
    ranged, sums = _range_sums(keyed, bounds)
    for salt in range(1, 6):
        over = sums.loc[(sums["bytes"] > 2 * weight) & (sums["rows"] > 1), "range"].tolist()
        more = np.zeros(0, np.int64)
        if over:
            is_over = np.isin(np.arange(len(bounds) + 1), over)
            rows = ranged.filter(F.element_at(F.lit(is_over.tolist()), (F.col("range") + 1).cast("int")))
            more = np.setdiff1d(_splitters(rows, weight / 2, salt), bounds)
        if not len(more):
            break
        bounds = np.union1d(bounds, more)
        ranged, sums = _range_sums(keyed, bounds)
    before = sums["bytes"].cumsum() - sums["bytes"]
    middle = (before + sums["bytes"] / 2) / max(total, 1)
    sums["shard"] = np.minimum((middle * shards).astype(int), shards - 1)
    sums["first_slot"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    return bounds, sums[["range", "shard", "first_slot"]]


def _number(keyed: DataFrame, bounds: np.ndarray, ranges: pd.DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``key``; rows are numbered range by range."""
    spark = keyed.sparkSession
    places = spark.createDataFrame(
        [tuple(map(int, r)) for r in ranges.itertuples(index=False)],
        "_range long, shard int, _first_slot long",
    )
    in_range = Window.partitionBy("_range").orderBy("_key", "doc_id")
    return (
        keyed.withColumn("_range", range_of(bounds, F.col("_key")))
        .withColumn("_row", F.row_number().over(in_range))
        .join(places, "_range")
        .withColumn("slot", F.col("_first_slot") + F.col("_row") - 1)
        .drop("_range", "_row", "_first_slot", "_key")
    )


def _keys_stored(docs: DataFrame) -> DataFrame:
    path = run_folder(docs.sparkSession, "sharding") + "/keys"
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    docs.select("doc_id", record_size().alias("size"), record_key().alias("key"), crc).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The documents with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in it, from 0 without gaps).

    Columns of these names that ``docs`` already has are replaced. Rows that repeat
    in every column get slots of their own. A NULL text counts as an empty one.
    """
    bounds, ranges = plan_shards(_keys_stored(docs), shards)
    keyed = docs.drop("shard", "slot").withColumn("_key", record_key())
    return _number(keyed, bounds, ranges)


def shard_table(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where each document goes, without its text.

    Returns ``doc_id, size`` (bytes), ``text_crc32, law`` (``bytes``: shards of
    near-equal bytes), ``shard, slot`` and ``grown_shard`` (NULL: where a record
    goes depends on all records, not on its id alone).
    """
    keyed = _keys_stored(docs)
    bounds, ranges = plan_shards(keyed, shards)
    return _number(keyed.withColumnRenamed("key", "_key"), bounds, ranges).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_table(read_table(spark, sf_dir, "documents"))
