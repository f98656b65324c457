"""Quality classifier on held-out labels and odd rows. Texts outside the data folder are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from roomledger.llm import quality_model


def test_quality_on_held_out_labels(spark):
    base = data_dir("sf0.1")
    scored = quality_model.document_scores(spark, base).filter("held_out")
    both = scored.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    right = {r.quality: r.share for r in both.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.99 and right[0] > 0.93


def test_parts_of_words_carry_over_to_new_words(spark):
    rng = random.Random(4)
    made = lambda end: " ".join("".join(rng.choices("abcdefgh", k=5)) + end for _ in range(12))
    rows = [(i, made("ly" if i % 2 else "xx"), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(table, table)
    assert all(model.score(made("ly")) > 0.5 > model.score(made("xx")) for _ in range(50))


def test_pieces_of_a_long_text_count_as_the_whole(monkeypatch):
    text = "Some words\tof ünknown  length. " * 40
    whole = quality_model.feature_counts(text)
    monkeypatch.setattr(quality_model, "PIECE", 17)
    assert (quality_model.feature_counts(text) == whole).all()
    # 200 words and 199 pairs, and the parts of each word with its borders.
    parts = sum(max(0, len(w) + 3 - n) for w in text.split() for n in quality_model.PARTS)
    assert whole.sum() == 2 * len(text.split()) - 1 + parts


def test_odd_rows_and_labels(spark):
    rows = [(1, None), (2, ""), (None, "word " * 30), (3, "word"), (3, "word"), (2**60 + 1, "x" * 3_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    for labels in ([], [(3, 1)], [(3, 0), (3, 1), (None, 1), (1, 0), (2, None)], [(i, i % 2) for i in range(4)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int")
        got = quality_model.score_documents(docs, table).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert quality_model.score_documents(docs.limit(0), table).count() == 0


def test_contradicting_labels_keep_scores_finite():
    rng = np.random.default_rng(5)
    features = [np.arange(20, dtype=np.uint32)] * 500
    model = quality_model.fit(rng.integers(0, 2, 500), features, [np.full(20, 0.05, np.float32)] * 500, rate=3.0)
    assert np.isfinite(model.leanings).all() and np.isfinite(model.bias)
