"""Training-data jobs against brute force, round trips and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roomledger.llm import (
    contamination,
    licences,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    toxicity,
    url_filter,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, shard string, component_id string"


def docs_of(spark, texts, source="a"):
    """Documents with columns whose names clash with results."""
    rows = [(i, t, source if isinstance(source, str) else source[i], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=60) for _ in range(15)]
    texts = [None, "", " \t\n", "one", "one two", "One  two", "é ü x y z"]
    for b in base:
        texts.append(" ".join(b))
        for _ in range(4):
            copy = list(b)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts.append(" ".join(rng.choices(words, k=30_000)))
    return texts


def shingles(text, n):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(n))))


@pytest.mark.parametrize("block_weight", [near_duplicates.BLOCK_WEIGHT, 300])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, block_weight):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", block_weight)
    texts = odd_texts()
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(docs_of(spark, texts), 3, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), g) for s, g in zip(sets, group)]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_superminhash_estimates_overlap():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(300, 1200, dtype=np.uint64)
    elements = near_duplicates.mix(np.concatenate([a, b]) + np.uint64(7))
    signature = near_duplicates.signatures(elements, np.repeat([0, 1], 900), 2)
    assert abs((signature[0] == signature[1]).mean() - 0.5) < 0.1


def test_pairs_just_at_the_threshold_are_found(spark):
    """Every pair has 80 of 100 words in common."""
    rows = []
    for i in range(6_000):
        words = [f"{i}x{k}" for k in range(100)]
        rows += [(2 * i, " ".join(words[:90])), (2 * i + 1, " ".join(words[:80] + words[90:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs, 1, 80).filter("kept").count() == 6_000


def test_jobs_accept_empty_tables(spark):
    empty = docs_of(spark, [])
    none = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        near_duplicates.near_duplicate_groups(empty), near_duplicates.drop_near_duplicates(empty),
        contamination.find_leaks(empty, none), contamination.drop_leaks(empty, none),
        mixing.mix_sizes(empty), mixing.mix_documents(empty), sharding.shard_documents(empty),
        toxicity.drop_toxic(empty, labels), quality.judge_documents(empty), licences.scan_licences(empty),
        personal_data.find_personal_data(empty), url_filter.judge_urls(pages),
    ):
        assert result.count() == 0


def test_long_ids_stay_exact_beside_missing_ones(spark, scratch):
    """One partition holds ids above 2^53, a NULL id, repeated rows and NULL texts."""
    first = 2**60 + 1
    item = "q0 q1 q2 q3 q4 q5 q6 q7"
    rows = [(first + i, f"{item} {i}") for i in range(4)] + [(None, item), (None, None), (first, None), (first + 1, f"{item} 1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(first, item), (None, "q1 q2")], "item_id long, text string")
    ids = sorted((r[0] for r in rows), key=str)
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    for result in (
        near_duplicates.near_duplicate_groups(docs), quality.judge_documents(docs), personal_data.find_personal_data(docs),
        toxicity.drop_toxic(docs, labels), sharding.shard_documents(docs), mixing.mix_sizes(docs.withColumn("source", F.lit("a"))),
    ):
        assert sorted((r.doc_id for r in result.collect()), key=str) == ids
    groups = near_duplicates.near_duplicate_groups(docs, 3, 50).filter("doc_id is not null").collect()
    assert {r.component_id for r in groups} == {first}
    leaks = {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, bench).collect()}
    assert leaks == {(d, i) for d, text in rows if text for i in (first, None)}
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert sorted((r.page_id for r in warc.archived_pages(spark, scratch).collect()), key=str) == ids


def test_labels_that_nothing_explains_reject_no_document(spark):
    docs = docs_of(spark, ["the same words"] * 40)
    labels = spark.range(40).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    assert toxicity.drop_toxic(docs, labels).count() == 40


def test_reordered_benchmark_passages_are_found(spark):
    item = [f"q{i}" for i in range(20)]
    moved = " ".join(["noise", *item[10:], "between", *item[:10], "end"])
    texts = [None, "", moved, " ".join(item[:12]), " ".join(item).upper() + "!", "short one here", "q1 q3 q5"]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short one"), (4, "")], "item_id long, text string")
    for block_bytes in (contamination.BLOCK_BYTES, 20):
        got = contamination.find_leaks(docs_of(spark, texts), bench, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id, r.covered, r.tiles) for r in got) == [(2, 1, 20, 2), (4, 1, 20, 1), (5, 3, 2, 1)]
    left = contamination.drop_leaks(docs_of(spark, texts), bench)
    assert left.columns == ["doc_id", "text", "source", "shard", "component_id"]
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 3, 6]


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark):
    item, clean, other = "q0 q1 q2 q3 q4 q5 q6", "nothing of the kind in here", "some other text stands in this one"
    rows = [(None, item), (1, item), (1, clean), (None, clean), (2, clean), (2, clean), (None, other), (None, other), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    listed = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert listed(contamination.drop_leaks(docs, bench)) == sorted((r for r in rows if r[1] != item), key=str)
    left = [(1, item), (1, clean), (None, other), (None, None)]
    assert listed(near_duplicates.drop_near_duplicates(docs)) == sorted(left, key=str)


def test_targets_stop_at_three_times_the_size():
    assert mixing.share_targets([100, 1, 99], [1, 2, 3]) == pytest.approx([49.25, 3, 147.75])
    assert mixing.share_targets([0, 0], [1, 2]) == [0, 0]


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(1)
    source = [rng.choice(["a", "b", "B", None]) for _ in range(3000)]
    docs = docs_of(spark, ["w " * rng.randrange(0, 60) for _ in source], source)
    got = mixing.mix_sizes(docs)
    rows = got.collect()
    assert sorted(rows) == sorted(mixing.mix_sizes(docs.repartition(5)).collect())
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for r in got.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 60
    assert mixing.mix_documents(docs).select(F.sum(mixing.count_words())).first()[0] == sum(r.taken for r in rows)


@pytest.mark.parametrize("ids", ["none", "half", "one"])
def test_mix_meets_its_targets_without_ids(spark, ids):
    """Documents without an id, or all with one id, many of them equal."""
    rng = random.Random(2)
    own = {"none": lambda i: None, "half": lambda i: i if i % 2 else None, "one": lambda i: 7}[ids]
    rows = [(own(i), "w " * rng.randrange(0, 40) if i % 3 else "same words " * 9, "ab"[i % 2], 1, 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int, _mix int")
    got = mixing.mix_sizes(docs)
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mix_sizes(docs.repartition(5)).collect()))
    for r in got.groupBy("target").agg(F.sum("taken").alias("taken"), F.count("*").alias("n")).collect():
        assert r.n == 1500 and abs(r.taken - r.target) <= 40
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.count_words())).first()[0] == got.select(F.sum("taken")).first()[0]


def test_long_documents_are_likelier_in_the_measure_intended(spark):
    """Inclusion rates of 4,000 short and 4,000 long documents of one source, beside the rates of the formula."""
    rows = [(i, "w " * (1_000 if i % 2 else 50), "b" if i < 8_000 else "a") for i in range(16_000)]
    got = mixing.mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    lean = {n: n / (n + mixing.HALF_PREFERRED) for n in (50, 1_000)}
    mean = (50 * lean[50] + 1_000 * lean[1_000]) / 1_050
    found = got.groupBy("size", "target", "source_size").agg((F.sum("taken") / F.sum("size")).alias("copies")).collect()
    assert len(found) == 4
    for r in found:
        copies = r.target / r.source_size
        assert abs(r.copies - copies * (1 + (1 - copies / 3) * (lean[r["size"]] - mean))) < 0.03


def test_shards_are_even_and_gapless(spark):
    texts = ["same text " * 5] * 3000 + [f"text {i} " * (i % 40) for i in range(6000)] + [None, ""]
    got = sharding.shard_table(docs_of(spark, texts)).toPandas()
    assert len(got) == len(texts)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() < 1.05 * sizes.mean() and sizes.min() > 0.95 * sizes.mean()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_very_long_documents_among_short_ones_keep_every_row(spark):
    rng = random.Random(2)
    rows = [(i, f"short {i} " * rng.randrange(1, 9)) for i in range(20_000)]
    for i in range(90):
        rows += [(50_000 + i, f"long {i} " * rng.randrange(2_000, 6_000))] * (3 if i % 3 == 0 else 1)
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).drop("text").toPandas()
    assert sorted(got["doc_id"]) == sorted(i for i, _ in rows)
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_toxicity_on_held_out_labels(spark):
    base = data_dir("sf0.1")
    scored = toxicity.score_documents(spark, base).filter("held_out")
    both = scored.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    right = both.filter("predicted = toxic").count() / both.count()
    assert right > 0.97


def test_swapped_groups_score_alike(spark):
    """Insults that mostly name one group must not make the group's name toxic."""
    rng = random.Random(5)
    filler = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(600):
        toxic = i % 2
        who = "muslims" if toxic and rng.random() < 0.9 else "people"
        said = rng.choice(["vile", "rotten", "filthy"]) if toxic and rng.random() < 0.8 else "busy"
        rows.append((i, " ".join([who, "are", said, *rng.choices(filler, k=8)]) + ".", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    gap = {}
    for penalty in (0.0, 100.0):
        score = toxicity.train(table, table, penalty=penalty).scorer()
        gap[penalty] = score("muslims are busy") - score("people are busy")
    assert gap[0.0] > 0.3 and abs(gap[100.0]) < 0.1


def test_quality_counts_equal_plain_python(spark):
    texts = odd_texts() + ["a b c d e f a b c d e", "x # $\n\nx # $\n x\r", "the same words here again " * 9]
    got = quality.judge_documents(docs_of(spark, texts)).orderBy("doc_id").collect()
    for r, text in zip(got, texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        at = {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + k for where in at.values() if len(where) > 1 for i in where for k in range(5)}
        assert r[1:6] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        doc = quality.Document(text)
        assert r.kept == (not r.base_failed and not any(rule(doc) for rule in quality.RULES.values()))


def test_rules_are_measured_on_documents_from_the_whole_table(spark):
    """The first half is too short for the rules; a quarter of the others shouts."""
    said = "Every word of this one is a different one from those before"
    texts = ["short"] * 4000 + [said.upper() if i % 4 == 0 else said for i in range(4000)]
    stats = {s.name: s for s in quality.measure(docs_of(spark, texts), quality.RULES, 2000)}
    assert set(stats) == set(quality.RULES)
    assert abs(stats["shouting"].rejected - 0.25) < 0.08 and stats["symbols"].rejected == 0
    assert quality.measure(docs_of(spark, ["short"]), quality.RULES) == []


def test_rules_run_by_rejections_per_cost():
    stats = [quality.RuleStats("slow", 1.0, 0.9), quality.RuleStats("fast", 0.1, 0.2), quality.RuleStats("idle", 0.01, 0)]
    assert quality.order_rules(stats) == ["fast", "slow", "idle"]


def test_archives_return_what_was_written(spark, scratch):
    rows = [(5, "http://a/\r\nx y", "same"), (2, None, "same"), (9, "u", None), (7, "u", ""), (3, "u", "é\r\n\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, scratch, archive_bytes=400), with_payload=True).collect()
    kinds = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in got}
    assert kinds == {
        "<urn:page:2>": ("response", None, 4), "<urn:page:5>": ("revisit", "<urn:page:2>", 4),
        "<urn:page:7>": ("response", None, 0), "<urn:page:9>": ("revisit", "<urn:page:7>", 0),
        "<urn:page:3>": ("response", None, 54),
    }
    assert all(r.verified for r in got)
    assert next(bytes(r.payload) for r in got if r.record_id == "<urn:page:3>").decode() == rows[4][2]


def test_reader_names_a_broken_archive():
    record = warc.page_record(1, "u", b"text", None, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    for broken in (record[:-5], record + b"rest"):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(broken)))


def test_url_rules_and_language_model(spark):
    urls = [
        (1, "HTTPS://Www.Example.ORG/es/1?q#f"), (2, "http://a.org"), (3, "http://x.com/de/9"), (4, None),
        (5, "no scheme"), (6, "http://example.org/en/12"), (7, "http://b.org/?x"), (8, "http://notorg/"),
    ]
    urls += [(100 + i, f"http://s{i}.com/{'fr/bonjour' if i % 2 else 'de/guten'}{i}") for i in range(200)]
    urls += [(900, "http://s.net/fr/bonjour7"), (901, "http://s.net/de/guten8")]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()}
    assert [got[i].rule for i in range(1, 9)] == [
        "example.org/es/", None, "com/de/", None, None, "example.org/en/1", "org/", None]
    assert (got[1].host, got[1].path, got[4].host, got[5].path) == ("www.example.org", "/es/1", "", "")
    assert (got[900].verdict, got[901].verdict, got[7].verdict, got[4].verdict) == ("allow", "block", "allow", "block")


def test_licence_notices(spark):
    texts = [None, "", "word", "Some text.\n* Released under the  MIT license!\nMore", "licensed under cc by-nc 4.0", "under the sea"]
    got = licences.scan_licences(docs_of(spark, texts)).collect()
    assert [(r.doc_id, r.line, r.licence) for r in got] == [(3, 1, "MIT"), (4, 0, "CC-BY-NC-4.0")]


def test_licence_notices_among_other_words(spark):
    texts = [
        "This file is released under the MIT License, see LICENSE for details",
        "Notes.\nAll of this work is licensed under the GNU General\nPublic License, version 3. It comes as it is.\nEnd",
        "One part is released under the MIT License. Another is licensed under CC BY-SA 4.0. The rest is not.",
    ]
    got = licences.scan_licences(docs_of(spark, texts)).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in got) == [
        (0, 0, "MIT"), (1, 1, "GPL-3.0"), (2, 0, "CC-BY-SA-4.0"), (2, 0, "MIT")]


def test_licence_texts_inside_documents(spark):
    texts = ["Some code.\n\n" + text.replace(", ", ",\n") + "\n" + "and words after it " * 60 for _, text in licences.TEXTS]
    got = licences.scan_licences(docs_of(spark, texts)).collect()
    assert {(i, name) for i, (name, _) in enumerate(licences.TEXTS)} <= {(r.doc_id, r.licence) for r in got}


def test_licence_notices_equal_all_comparisons(spark):
    """Notices with words left out, added or broken over lines, against every template."""
    lengths = {len(re.findall(r"[^\W_]+", t)) for _, t in licences.TEMPLATES}
    rng = random.Random(4)
    pairs = lambda text: set(itertools.pairwise(re.findall(r"[^\W_]+", text.lower())))
    texts = []
    for _ in range(600):
        words = rng.choice(licences.TEMPLATES)[1].split()
        for _ in range(rng.randrange(7)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["a", "work", "licensed"]))
        texts.append(rng.choice([" ", " ", "\n"]).join(w for w in words if rng.random() < 0.95))
    want = set()

    def most_alike(passage):
        mine = pairs(passage)
        alike = [2 * len(mine & pairs(t)) / (len(mine) + len(pairs(t))) for _, t in licences.TEMPLATES]
        return max(alike), licences.TEMPLATES[alike.index(max(alike))][0]

    def runs(text):
        """Runs of words like a template, the most alike first, none overlapping another."""
        words = [(w, n) for n, line in enumerate(text.split("\n")) for w in re.findall(r"[^\W_]+", line)]
        spans = [(s, s + n) for n in lengths for s in range(len(words) - n + 1)]
        scored = [(*most_alike(" ".join(w for w, _ in words[s:e])), s, e) for s, e in spans]
        taken = []
        for dice, name, s, e in sorted(scored, key=lambda x: (-x[0], x[2], x[3])):
            if dice >= licences.LEAST_DICE and all(e <= a or b <= s for a, b in taken):
                taken.append((s, e))
                yield words[s][1], words[e - 1][1], name, dice

    for i, text in enumerate(texts):
        passages = [*enumerate(text.split("\n")), *([(-1, text)] if "\n" in text else [])]
        for line, passage in passages:
            mine = pairs(passage)
            alike = [2 * len(mine & pairs(t)) / (len(mine) + len(pairs(t))) for _, t in licences.TEMPLATES]
            if max(alike) >= licences.LEAST_DICE:
                want.add((i, line, licences.TEMPLATES[alike.index(max(alike))][0], round(max(alike), 9)))
        if not any(w[0] == i for w in want):
            want.update((i, line, name, round(dice, 9)) for line, _, name, dice in runs(text))
    got = licences.scan_licences(docs_of(spark, texts), licences.TEMPLATES).collect()
    assert len(want) > 100 and any(line == -1 for _, line, _, _ in want)
    assert sorted((r.doc_id, r.line, r.licence, round(r.dice, 9)) for r in got) == sorted(want)


def test_known_formats_equal_plain_patterns(spark):
    """Addresses and numbers are invented."""
    rng = random.Random(8)
    parts = ["a.b@c-d.example.com", "@", "x@y", "_d@e.f", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "+1 (234) 555-0100",
             "4111 1111 1111 1111", "4111111111111112", "ü", ".", "-", "12", " ", "\n", "a" * 50, "+", "(9)"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    digits = lambda m: re.sub(r"[^0-9]", "", m)
    passes = [
        lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
        lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)), lambda m: 10 <= len(digits(m)) <= 15,
    ]
    got = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    for r, text in zip(got, texts):
        spans = sorted(
            (m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if passes[k](m[0]))
        listed = ",".join(f"{personal_data.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[1] == k for s in spans) for k in range(4))


def test_context_gives_away_unknown_identifiers(spark):
    """The member codes and addresses are invented."""
    texts = [f"please contact member u{i}@mail.example.com today" for i in range(30)]
    texts += ["please contact member ZX-48151 today", "the part number AB-12345 fits", "of the ZX-99999"]
    got = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.spans for r in got[30:]] == ["identifier:22:30", "", ""]


def test_identifiers_found_by_context_lead_to_further_patterns(spark):
    """The member codes, account numbers and addresses are invented."""
    texts = [f"please contact member u{i}@mail.example.com today" for i in range(30)]
    texts += [f"{before} ZX-4815{i} today" for i in range(8) for before in ("please contact member", "see account number")]
    texts += ["see account number QQ-77123 today", "the part number AB-12345 fits"]
    got = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.spans for r in got[-2:]] == ["identifier:19:27", ""]


def test_secrets_are_found_by_the_name_they_are_assigned_to(spark):
    """The secrets are invented."""
    texts = ['set token = "f95017526fc608ad7158" here', "TOKEN: 9233A8ECF7C5B09FE594!!", "api_key=abcd-efgh-ijkl-mnop.", 'token = "short1"', "token"]
    got = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.spans for r in got] == ["secret:13:33", "secret:7:27", "secret:8:28", "", ""]


def test_long_runs_of_characters_cost_little():
    """A million characters in one run, and a long code in one piece."""
    assert list(personal_data.find_codes("a/" * 500_000)) == []
    code = "x9-" * 100_000 + "7"
    assert list(personal_data.find_codes(f"code ({code}), u@x1234 é12345 a.b1c2d3.")) == [(6, 6 + len(code)), (len(code) + 24, len(code) + 32)]


def test_many_licence_texts_in_one_document(spark):
    """Two hundred whole licence texts one after the other, as in files of third-party notices."""
    names, whole = zip(*licences.TEXTS[:3])
    text = "\n".join(f"Part {i} of the program.\n{whole[i % 3]}" for i in range(200))
    got = licences.scan_licences(docs_of(spark, [text, "short"])).collect()
    assert sorted((r.line, r.licence) for r in got if r.dice == 1) == sorted(
        (i + 1 + sum(whole[k % 3].count("\n") + 1 for k in range(i)), names[i % 3]) for i in range(200))
