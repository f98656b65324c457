"""Importance resampling: the documents that read most like a target corpus.

Words are counted in hashed buckets, over all documents and over the target. A bucket
gains what its words are likelier in the target, and a document weighs the mean gain of
its words. Random noise of the Gumbel kind turns "highest scores first" into a draw
without replacement with chances in proportion to the weights' exponentials. No sort of
all documents is needed: the score that just enough documents reach is found by counting.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.llm.words import ALNUM_BYTES, id_text
from roomledger.operators.ranking import with_position
from roomledger.sources.tables import read_table

BUCKETS = 10_000
#: Shortest documents, in words, that can be drawn.
LEAST_WORDS = 20
#: Documents drawn of every hundred that are long enough.
PERCENT = 10
SEED = 2024
#: Thresholds counted in one pass over the scores, so a pass leaves a sixteenth of the interval.
PROBES = 15
#: Words a task remembers the buckets of.
REMEMBERED = 500_000

# Letters in lower case; whatever is no letter, digit or part of a non-ASCII character parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if ALNUM_BYTES[b] else 32 for b in range(256))


class _Buckets(dict):
    """Bucket of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[word] = zlib.crc32(word) % BUCKETS
        return bucket


def word_buckets(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """The bucket of every word of the text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many words of a partition fall into each bucket."""
    counts, known = np.zeros(BUCKETS, np.int64), _Buckets()
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(word_buckets(text, known), minlength=BUCKETS)
    some = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": some, "words": counts[some]})


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Words of all texts by bucket; one number per bucket reaches the driver."""
    counts = docs.select("text").filter("text is not null").mapInPandas(_count, "bucket long, words long")
    found = counts.groupBy("bucket").agg(F.sum("words").alias("words")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["words"].to_numpy(np.int64)
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of each bucket, each bucket counted once more than found."""
    all_docs, all_target = int(docs.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_docs + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
            for s, t in zip(docs.tolist(), target.tolist())
        ],
        np.int64,
    )


def noise(doc_id: str | None, seed: int = SEED) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _score(gains: np.ndarray, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Buckets()
        for batch in batches:
            sizes, weights = [], []
            for text in batch["text"]:
                buckets = word_buckets(text, known)
                sizes.append(len(buckets))
                weights.append(int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0)
            ids = [None if pd.isna(i) else i for i in batch["doc_id"]]
            yield pd.DataFrame(
                {
                    "doc_id": pd.Series(ids, dtype=object),
                    "n_features": sizes,
                    "weight": weights,
                    "score": [w + noise(i, seed) for w, i in zip(weights, ids)],
                }
            )

    return run


def cutoff(rows: DataFrame, value: Column, need: int) -> int:
    """The greatest whole number that ``value`` reaches in at least ``need`` of the rows.

    The interval it lies in is narrowed by exact counts, ``PROBES`` thresholds in a pass.
    There must be ``need`` rows with a value.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        width = high - low
        probes = sorted({low + max(1, width * k // (PROBES + 1)) for k in range(1, PROBES + 1)} | {high})
        reached = rows.agg(*[F.count_if(value >= F.lit(p)) for p in probes]).first()
        enough = [p for p, n in zip(probes, reached) if n >= need]
        short = [p for p, n in zip(probes, reached) if n < need]
        low, high = max([low, *enough]), min([high + 1, *short]) - 1
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` % of the documents, those like ``target`` with the best chances.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``. Returns every row's ``doc_id,
    n_features`` (words), ``weight``, ``score`` (weight plus noise) and ``rank``: 1 for the highest
    score, equal ones by ``doc_id``, NULL if not drawn. Documents of fewer than ``least_words`` words
    are scored but never drawn, and the number drawn is rounded down. NULL and empty texts weigh 0.
    Rows without a ``doc_id`` share one noise and come first among equal scores; of rows equal in
    score and ``doc_id`` at the very end of the draw, those with fewer words are drawn.

    Scores are stored once. The last score drawn, and among its rows the last ``doc_id``, are
    found by counting rows; only drawn rows are then sorted.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "resampling") + "/scores"
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = docs.select(id_text("doc_id"), "text").mapInPandas(
        _score(gains, seed), "doc_id string, n_features long, weight long, score long"
    )
    scored.withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(path)
    scored = spark.read.parquet(path)

    long_enough = F.col("n_features") >= least_words
    need = scored.filter(long_enough).count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not need:
        return scored.select("*", unranked)
    able = scored.filter(long_enough)
    last_score = cutoff(able, F.col("score"), need)
    tied = able.filter(F.col("score") == last_score)
    # Smaller ids come first, so the search runs over their negatives; -1 - id cannot overflow.
    place = F.coalesce(-1 - F.col("doc_id"), F.lit(2**63 - 1))
    last_place = cutoff(tied, place, need - able.filter(F.col("score") > last_score).count())
    drawn = long_enough & ((F.col("score") > last_score) | ((F.col("score") == last_score) & (place >= last_place)))
    order = [F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("n_features"), F.asc("weight")]
    ranked = with_position(scored.filter(drawn), order, "rank")
    # Repeated rows can reach one place beyond the number to draw.
    rank = F.when(F.col("rank") <= need, F.col("rank")).alias("rank")
    return ranked.select(*scored.columns, rank).union(scored.filter(~drawn).select("*", unranked))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much they read like the benchmark."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
