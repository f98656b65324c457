"""Quality classifier of averaged word and subword vectors, learnt from labelled documents.

Every word, every pair of neighbouring words and every run of a few characters within a
word has a vector, found by a hash. A document is the mean of its vectors, and a softmax
over that mean tells how likely it is of good quality. Parts of words carry over to words
never seen in training. Vectors and softmax are learnt together by stochastic gradient
descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.rows import held_out
from roomledger.llm.words import mix, split_words, text_bytes
from roomledger.sources.tables import read_table

#: Hashed features; two that share a vector are learnt as one.
BUCKETS = 2**16
#: Numbers in a vector.
SIZE = 16
#: Characters of the parts of words; a word's borders count as characters.
PARTS = (3, 4)
#: The fit uses about this many labelled documents at most, drawn by a hash of their id.
TRAIN_DOCS = 4_000
#: Greatest weight of the softmax.
MOST_WEIGHT = 10.0
#: Characters looked at together, which bounds the arrays of a task however long a text is.
PIECE = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint32)


def _word_features(text: str) -> np.ndarray:
    """Words and pairs of neighbours. A word that follows itself makes the same pair whatever it is."""
    words = split_words(text_bytes(text)).hashes
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * _STEP + words[:-1])
    return np.concatenate([words, mix(pairs)])


def _part_features(text: str) -> Iterator[np.ndarray]:
    """Runs of characters that cross no border between words."""
    most = max(PARTS)
    padded = f" {text} ".encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(padded, np.uint32)
    for start in range(0, len(codes), PIECE):
        piece = codes[start : start + PIECE + most - 1]
        space = np.isin(piece, _SPACES)
        letters = np.where(space, np.uint32(32), piece).astype(np.uint64)
        for n in PARTS:
            count = min(PIECE, len(piece) - n + 1)
            if count <= 0:
                continue
            hashed, inside = letters[:count], np.ones(count, bool)
            for k in range(1, n):
                hashed = hashed * _STEP + letters[k : k + count]
                if k < n - 1:
                    inside &= ~space[k : k + count]
            yield mix(hashed[inside] + np.uint64(n))


def feature_counts(text: str | None) -> np.ndarray:
    """How often each of the ``BUCKETS`` features occurs in the text; whole texts, however long."""
    counts = np.zeros(BUCKETS, np.int64)
    if text:
        for features in (_word_features(text), *_part_features(text)):
            counts += np.bincount((features % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class Model:
    """``leanings`` of the features towards good quality; their mean plus ``bias`` is a text's log odds."""

    bias: float
    leanings: np.ndarray

    def score(self, text: str | None) -> float:
        """Likelihood, between 0 and 1, that the text is of good quality."""
        total, count = 0.0, 0
        if text:
            for features in (_word_features(text), *_part_features(text)):
                total += float(self.leanings[(features % np.uint64(BUCKETS)).astype(np.int64)].sum())
                count += len(features)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(count, 1), -30, 30))))

    def column(self, text: str = "text") -> Column:
        """Score column over the text column named ``text``."""
        score: Callable[[str | None], float] = self.score

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series([score(t) for t in texts], dtype="float64")

        return quality(F.col(text))


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Labelled texts as the numbers of their features and the share of each in the text."""
    for batch in batches:
        features, shares = [], []
        for text in batch["text"]:
            counts = feature_counts(text)
            some = np.flatnonzero(counts)
            features.append(some.astype(np.uint32).tobytes())
            shares.append((counts[some] / max(counts.sum(), 1)).astype(np.float32).tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": features, "shares": shares})


def fit(labels: np.ndarray, features: list[np.ndarray], shares: list[np.ndarray], epochs: int = 10, rate: float = 0.5,
        seed: int = 0) -> Model:
    """Learn vectors and softmax by stochastic gradient descent, one document a step."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    softmax, bias = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(labels), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            speed = rate * (1 - step / steps)
            step += 1
            mean = shares[i] @ vectors[features[i]]
            odds = softmax @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            # Each vector moves as far as their mean should.
            vectors[features[i]] -= speed * (error @ softmax)
            softmax -= speed * np.outer(error, mean)
            # Vectors and softmax drive each other on; labels that contradict one another must not let them run away.
            softmax /= max(1.0, np.abs(softmax).max() / MOST_WEIGHT)
            bias -= speed * error
    lean = softmax[1] - softmax[0]
    return Model(float(bias[1] - bias[0]), (vectors @ lean).astype(np.float64))


def train(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Fit a :class:`Model` on the documents that ``labels (doc_id, quality)`` covers.

    About ``train_docs`` labelled documents are used at most, drawn by a hash of their id; their
    feature numbers are all that reaches the driver. NULL labels and texts are left out; a document
    labelled twice counts as good only if every label says so. With one kind of documents only,
    every text scores as that kind; without any, as good.
    """
    labels = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .filter("label in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    share = min(1.0, train_docs / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about train_docs pairs of numbers, so the documents are not shuffled to meet them.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").filter("text is not null")
    coded = rows.mapInPandas(_encode, "doc_id long, label int, features binary, shares binary").toPandas()
    # The same order on every run, so that the fit comes out the same.
    coded = coded.sort_values(["doc_id", "features"], kind="stable")
    found = coded["label"].to_numpy(np.int64)
    if not len(found) or found.min() == found.max():
        return Model(-30.0 if len(found) and not found[0] else 30.0, np.zeros(BUCKETS))
    return fit(
        found, [np.frombuffer(f, np.uint32) for f in coded["features"]], [np.frombuffer(s, np.float32) for s in coded["shares"]]
    )


def score_documents(docs: DataFrame, labels: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` marks the fifth of the documents whose labels the classifier never saw;
    accuracy is to be measured there. ``predicted`` is 1 from ``least_score`` on. A NULL text
    scores as an empty one; repeated rows score alike.
    """
    model = train(docs, labels.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= least_score).cast("int")
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learnt from their labels."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
