"""Toxicity classifier that does not hold the mention of a group against a text.

A logistic regression over words and word beginnings, fitted on labelled
documents. Each labelled sentence that names a group of people is also read with
the group swapped for another one or for a neutral word; the fit is penalised
when its score changes. So the score rests on what is said, not on whom it names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.rows import held_out
from roomledger.sources.tables import read_table

#: The fit uses about this many labelled documents at most, drawn by a hash of their id.
TRAIN_DOCS = 20_000
#: Evidence (likelihood-ratio statistic) a word or word beginning needs to be weighed; all that have it are.
LEAST_EVIDENCE = 10.0
PREFIXES = (4, 5, 6)

#: Names of groups that can stand for one another in a sentence, each led by a neutral word.
IDENTITY_TERMS = [
    ["people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
     "immigrants", "refugees", "gays", "lesbians", "asians", "africans", "europeans"],
    ["person", "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist",
     "immigrant", "refugee", "gay", "lesbian", "asian", "african", "european"],
    ["leute", "frauen", "männer", "muslime", "christen", "juden", "migranten", "flüchtlinge"],
    ["gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés"],
    ["gente", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados"],
]

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def features(words: set[str]) -> set[str]:
    """The words themselves and, marked with ``*``, how longer words begin."""
    out = set(words)
    for n in PREFIXES:
        out.update(w[:n] + "*" for w in words if len(w) > n)
    return out


@dataclass
class Model:
    """Weights of features; the score of a text is the logistic of their sum plus the bias."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def scorer(self) -> Callable[[str | None], float]:
        """Function from a text to its score between 0 and 1."""
        whole = {k: w for k, w in self.weights.items() if not k.endswith("*")}
        starts = [(n, {k[:-1]: w for k, w in self.weights.items() if k.endswith("*") and len(k) == n + 1}) for n in PREFIXES]

        def score(text: str | None) -> float:
            words = set(_WORD.findall((text or "").lower()))
            total = self.bias + sum(whole[w] for w in words & whole.keys())
            for n, table in starts:
                if table:
                    begun = {w[:n] for w in words if len(w) > n}
                    total += sum(table[w] for w in begun & table.keys())
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score

    def column(self, text: str = "text"):
        """Score column over the text column named ``text``."""
        score = self.scorer()

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([score(t) for t in texts], dtype="float64")

        return toxicity(F.col(text))


def _count_features(most: int = 300_000):
    """Task that counts in how many toxic and other documents each feature occurs."""

    def table(counts: dict[int, Counter]) -> pd.DataFrame:
        keys = list(counts[0].keys() | counts[1].keys())
        return pd.DataFrame(
            {"feature": pd.Series(keys, dtype=object), "toxic": [counts[1][k] for k in keys], "other": [counts[0][k] for k in keys]}
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[label].update(features(set(_WORD.findall(text.lower()))))
                if len(counts[0]) + len(counts[1]) > most:
                    yield table(counts)
                    counts = {0: Counter(), 1: Counter()}
        yield table(counts)

    return run


def _swaps(text: str, terms: dict[str, list[str]]) -> Counter:
    """Identity terms of each sentence with every term that could stand in their place."""
    found: Counter = Counter()
    if terms.keys().isdisjoint(_WORD.findall(text)):
        return found
    for sentence in _SENTENCE.findall(text):
        words = set(_WORD.findall(sentence))
        for term in words & terms.keys():
            found.update((term, other) for other in terms[term] if other not in words)
    return found


def _encode(columns: dict[str, int], terms: dict[str, list[str]]):
    """Task that turns each labelled text into feature numbers and its identity swaps."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cols, swaps = [], []
            for text in batch["text"].str.lower():
                have = features(set(_WORD.findall(text)))
                cols.append([columns[f] for f in have & columns.keys()])
                swaps.append([f"{a} {b} {n}" for (a, b), n in _swaps(text, terms).items()])
            yield pd.DataFrame({"label": batch["label"], "cols": cols, "swaps": swaps})

    return run


def _fit(labels: np.ndarray, cols: list, scale: np.ndarray, changes: np.ndarray, counts: np.ndarray, penalty: float,
         ridge: float = 1e-4, steps: int = 400, rate: float = 0.1) -> tuple[float, np.ndarray]:
    """Weights that minimise class-balanced log loss, ridge and the score changes under swaps."""
    n_features, changes = len(scale), changes * scale
    row = np.repeat(np.arange(len(labels)), [len(c) for c in cols])
    col = np.concatenate([np.asarray(c, np.int64) for c in cols])
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    w = np.zeros(n_features + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    weight = penalty * counts / max(counts.sum(), 1)
    for step in range(1, steps + 1):
        logit = w[-1] + np.bincount(row, w[col] * scale[col], len(labels))
        error = importance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels)
        grad = np.append(np.bincount(col, error[row], n_features) * scale + ridge * w[:-1], error.sum())
        grad[:-1] += 2 * changes.T @ (weight * (changes @ w[:-1]))
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(w[-1]), w[:-1] * scale


def train(docs: DataFrame, labels: DataFrame, penalty: float = 10.0, train_docs: int = TRAIN_DOCS,
          identity_terms: list[list[str]] = IDENTITY_TERMS) -> Model:
    """Fit a :class:`Model` on the documents that ``labels (doc_id, toxic)`` covers.

    About ``train_docs`` labelled documents are used at most, drawn by a hash of
    their id; only counts of the telling features and those documents' feature
    numbers reach the driver. ``penalty`` weighs the score changes under identity
    swaps. NULL labels and texts are left out; a document labelled twice counts as
    toxic if any label says so. With one kind of documents only, every text scores as
    that kind; where no feature tells the two kinds apart, every text scores below 0.5.
    """
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter("label in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    share = min(1.0, train_docs / max(1, labels.count()))
    drawn = labels.filter((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    # At most about train_docs pairs of numbers, so the documents are not shuffled to meet them.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").filter("text is not null")
    rows = rows.select("text", "label")

    total = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, other = total.get(1, 0), total.get(0, 0)
    if not toxic or not other:
        return Model(bias=30.0 if toxic else -30.0)

    counts = rows.mapInPandas(_count_features(), "feature string, toxic long, other long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    everywhere = (F.col("toxic") + F.col("other")) / float(toxic + other)

    def surprise(n, size):
        """Log-likelihood gain of the class's own rate over the common one."""
        rate = n / float(size)
        some = F.when(n > 0, n * F.log(rate / everywhere)).otherwise(0.0)
        rest = F.when(n < size, (size - n) * F.log((1 - rate) / (1 - everywhere))).otherwise(0.0)
        return some + rest

    evidence = 2 * (surprise(F.col("toxic"), toxic) + surprise(F.col("other"), other))
    # As many as the labelled sample has telling words, however large the corpus is.
    telling = counts.filter("toxic + other >= 3").filter(evidence >= LEAST_EVIDENCE)
    chosen = telling.toPandas().sort_values("feature", ignore_index=True)
    names = chosen["feature"].tolist()
    if not names:
        # Nothing tells the classes apart, so no text is more suspect than the others.
        return Model(bias=float(np.log(toxic / (other + 1 + toxic))))
    # Features that tell the classes apart more sharply get their weight more cheaply.
    odds = (chosen["toxic"] + 0.5) / (toxic + 1) / ((chosen["other"] + 0.5) / (other + 1))
    scale = np.abs(np.log(odds.to_numpy(float)))
    columns = {f: i for i, f in enumerate(names)}
    terms = {t: [o for o in group if o != t] for group in identity_terms for t in group}
    coded = rows.mapInPandas(_encode(columns, terms), "label int, cols array<int>, swaps array<string>").toPandas()

    swaps: Counter = Counter()
    for found in coded["swaps"]:
        for swap in found:
            a, b, n = swap.split(" ")
            swaps[a, b] += int(n)
    changes = np.zeros((len(swaps), len(names)))
    for i, (a, b) in enumerate(swaps):
        for term, sign in ((a, -1), (b, 1)):
            for f in features({term}) & columns.keys():
                changes[i, columns[f]] += sign
    matters = changes.any(axis=1)
    times = np.array(list(swaps.values()), float)
    bias, weights = _fit(
        coded["label"].to_numpy(), list(coded["cols"]), scale, changes[matters], times[matters], penalty
    )
    return Model(bias, dict(zip(names, weights.tolist())))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` marks the fifth of the documents whose labels the classifier
    never saw; accuracy is to be measured there. A NULL text scores as an empty one.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    model = train(docs, labels)
    return docs.select(
        "doc_id", held_out().alias("held_out"), model.column("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier fitted on ``labels`` scores below 0.5."""
    model = train(docs, labels.filter(~held_out()))
    return docs.filter(model.column("text") < 0.5)
