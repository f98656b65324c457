"""Importance resampling against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomledger.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in WORD.findall(lower)]


def plain_draw(rows, target):
    """Every row with weight, score and rank, all rows sorted."""
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    out = []
    for doc_id, text in rows:
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: len(able) // 10])}
    return sorted((*r, rank.get(r[0])) for r in out)


@pytest.mark.parametrize("alike", [False, True])
def test_draw_equals_a_full_sort(spark, monkeypatch, alike):
    """``alike`` gives all rows one noise, so that most scores are equal and ids decide."""
    rng = random.Random(3)
    words = ["Ant", "BEE", "cat2", "Éa", "été", "x", "y", "z"]
    texts = [" -".join(rng.choices(words, k=rng.randrange(15, 45))) for _ in range(700)]
    rows = [(i * 7 - 900, text) for i, text in enumerate(texts if not alike else texts[:1] * 700)]
    rows += [(9001, None), (9002, ""), (9003, "?! "), (2**60 + 1, " ".join(words * 9))]
    target = ["cat2 x x été", None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    want = plain_draw(rows, target)
    if alike:
        monkeypatch.setattr(resampling, "noise", lambda doc_id, seed: 5)
        able = sorted(((w[2], -w[0]) for w in want if w[1] >= 20), reverse=True)
        rank = {-i: n + 1 for n, (_, i) in enumerate(able[: len(able) // 10])}
        want = [(i, n, weight, weight + 5, rank.get(i)) for i, n, weight, _, _ in want]
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect())) == want


def test_repeated_missing_and_empty_rows(spark):
    text = "some words " * 12
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 30 + [(2, None)], "doc_id long, text string")
    target = spark.createDataFrame([("some",)], "text string")
    got = resampling.resample(docs, target).collect()
    assert len(got) == 61 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5, 6]
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).filter("rank is not null").count() == 6
