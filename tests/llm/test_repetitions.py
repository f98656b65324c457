"""Periodic runs of words against their definition. All texts are made up for the tests."""

from __future__ import annotations

import random

from roomledger.llm.repetitions import Run, find_runs, runs_of, text_runs


def all_runs(words, least):
    """Every stretch in which words q apart are equal, for every q that is no shorter period's multiple."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            shorter = any(all(words[k] == words[k + p] for k in range(at, end + q - p)) for p in range(1, q))
            if end > at and length >= max(least, 2 * q) and not shorter:
                found.append(Run(at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r.start, r.period))


def test_runs_equal_their_definition():
    rng = random.Random(1)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(50))]
        if rng.random() < 0.5:
            at, period = rng.randrange(8), rng.randrange(1, 12)
            words = words[:at] + (words[at : at + period] * 9)[: rng.randrange(60)] + words[: rng.randrange(9)]
        for least in (1, 5, 12):
            want = all_runs(words, least)
            assert runs_of(words, least) == want
            assert text_runs([b"%d" % w for w in words], least) == want


def test_runs_of_documents(spark):
    verse = " ".join(f"v{i}" for i in range(7))
    rows = [
        (1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, f"a  {verse}\n{verse} {verse} v0 b", "x"), (4, "same " * 20, "x"),
        (None, "é é é " * 6, "x"), (5, verse, "x"), (2**60 + 1, "same " * 11, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string").coalesce(1)
    got = sorted(find_runs(docs, with_text=True).collect(), key=lambda r: (r.doc_id or 0, r.length or 0, r.collapsed))
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [
        (None, 1, 0, 12, 2, 6000), (1, 0, *[None] * 4), (2, 0, *[None] * 4), (3, 0, *[None] * 4),
        (4, 1, 0, 20, 1, 20000), (4, 1, 1, 22, 7, 3142), (5, 0, *[None] * 4), (2**60 + 1, 0, *[None] * 4),
    ]
    assert [r.collapsed for r in got] == ["é é é", "", "", "", "same", f"a {verse} b", verse, ("same " * 11).strip()]
    assert find_runs(docs.limit(0)).count() == 0


def test_long_repetitions_end_soon():
    """200,000 words each: one word over and over, and a text said twice."""
    rng = random.Random(2)
    half = [b"%d" % rng.randrange(5_000) for _ in range(100_000)]
    assert text_runs([b"a"] * 200_000) == [Run(0, 200_000, 1)]
    assert text_runs(half * 2) == [Run(0, 200_000, 100_000)]
