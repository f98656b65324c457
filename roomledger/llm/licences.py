"""Licence notices in texts, found by the Dice coefficient over word bigrams.

Each line of a text, the text as a whole, and every run of as many words as a template
has, across line breaks, is compared with every template whose size allows the wanted
likeness at all. Texts without any of the templates' telling
word pairs are passed over first, which loses no notice.
"""

from __future__ import annotations

import itertools
import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.llm.licence_texts import TEXTS
from roomledger.sources.tables import read_table

#: Dice coefficient from which a passage counts as a licence's notice.
LEAST_DICE = 0.8

#: Notices by which works name their licence, with its SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
]

_NOT_WORDS = r"[^\p{L}\p{N}\n]+"


def normalised(text: Column) -> Column:
    """Lower-cased words with single blanks between them; line breaks stay."""
    return F.regexp_replace(F.lower(text), _NOT_WORDS, " ")


def word_bigrams(passage: Column) -> Column:
    """Distinct pairs of neighbouring words of a normalised passage."""
    words = F.filter(F.split(passage, "[ \n]+"), lambda w: w != "")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit(""))))
    return F.array_distinct(F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES + TEXTS,
                  least_dice: float = LEAST_DICE) -> DataFrame:
    """Licence notices in ``docs (doc_id, text)``: ``doc_id, line, licence, dice``.

    ``line`` counts from 0; -1 stands for the whole text of several lines. Each passage
    is returned with the template most like it, the first listed if two are equally so,
    when their Dice coefficient is ``least_dice`` or more. A notice among other words is
    returned with the line it starts in, unless it touches a passage already returned;
    such runs of words are compared with the templates of about their length, and of those
    that overlap, the one most like a template counts. Texts that are NULL or have
    fewer than two words hold no notice. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(templates)], "place int, licence string, text string"
    )
    known = known.select("place", "licence", word_bigrams(normalised(F.col("text"))).alias("pairs"))
    known = [r for r in known.orderBy("place").collect() if r["pairs"]]
    if not known:
        return spark.createDataFrame([], "doc_id long, line int, licence string, dice double")

    # Two sets of a and b pairs are at most 2 * min(a, b) / (a + b) alike.
    reach = (2 - least_dice) / least_dice * (1 + 1e-9)
    telling = _telling_pairs([r["pairs"] for r in known], reach)
    # Stored, so that all texts are searched once and each keeps its number.
    folder = run_folder(spark, "licences")
    docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        normalised(F.col("text")).alias("text"),
    ).filter(F.col("text").rlike(telling)).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    passages = _alike_passages(texts, known, telling, reach, least_dice)
    groups: list[list[tuple[int, Row]]] = []
    for n, row in sorted((len(normalised_words(templates[r["place"]][1])), r) for r in known):
        if not groups or n > groups[-1][-1][0] * reach * reach:
            groups.append([])
        groups[-1].append((n, row))
    runs = reduce(DataFrame.union, [_alike_runs(texts, group, reach, least_dice) for group in groups])
    passages = passages.groupBy("row").agg(F.collect_list(F.struct("line", "licence", "dice")).alias("passages"))
    order = F.struct((-F.col("dice")).alias("unlike"), "start", "end", "licence", "dice")
    runs = runs.groupBy("row").agg(F.array_sort(F.collect_list(order)).alias("runs"))

    line_of_word = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(_words(line), lambda w: i)))
    found = texts.join(passages, "row", "left").join(runs, "row", "left").filter("passages is not null or runs is not null")
    found = found.select(
        "doc_id", F.coalesce("passages", F.array().cast("array<struct<line:int,licence:string,dice:double>>")).alias("passages"),
        F.coalesce("runs", F.array().cast("array<struct<unlike:double,start:int,end:int,licence:string,dice:double>>")).alias("runs"),
        F.explode(F.array(line_of_word)).alias("lines"),
    )
    apart = F.filter("runs", lambda r: ~F.exists("passages", lambda p: (p["line"] == -1) | p["line"].between(
        F.get("lines", r["start"]), F.get("lines", r["end"] - 1))))
    named = lambda r: F.struct(F.get("lines", r["start"]).alias("line"), r["licence"].alias("licence"), r["dice"].alias("dice"))
    chosen = F.transform(F.aggregate(apart, F.slice("runs", 1, 0), _add_apart), named)
    return found.select("doc_id", F.inline(F.concat("passages", chosen)))


def normalised_words(text: str) -> list[str]:
    """Words of a template, as ``normalised`` parts them."""
    return re.findall(r"[^\W_]+", text.lower())


def _words(passage: Column) -> Column:
    return F.filter(F.split(passage, "[ \n]+"), lambda w: w != "")


def _alike_passages(texts: DataFrame, known: list[Row], telling: str, reach: float, least_dice: float) -> DataFrame:
    """Lines and whole texts that are like a template: ``row, line, dice, place, licence``."""
    sizes = [len(r["pairs"]) for r in known]
    lines = F.split("text", "\n")
    whole = F.when(F.size(lines) > 1, F.array(F.struct(F.lit(-1).alias("line"), F.col("text").alias("passage"))))
    each = F.transform(lines, lambda line, i: F.struct(i.alias("line"), line.alias("passage")))
    # Words are counted by their blanks first; only passages of a fitting length are taken apart.
    blanks = lambda p: F.length(p) - F.length(F.translate(p, " \n", ""))
    fitting = lambda s: blanks(s["passage"]).between(
        min(sizes) / reach - 2, max(sizes) * reach * 2 + 2
    )
    passages = texts.select("row", F.explode(
        F.filter(F.concat(each, F.coalesce(whole, F.array().cast("array<struct<line:int,passage:string>>"))), fitting)
    ).alias("part")).filter(F.col("part.passage").rlike(telling))
    # As a generator, so that the pairs are made once and not again in every comparison.
    pairs = passages.select("row", "part.line", F.explode(F.array(word_bigrams(F.col("part.passage")))).alias("pairs"))
    common = [F.size(F.array_intersect("pairs", F.lit(r["pairs"]))) for r in known]
    best = _most_alike(known, F.size("pairs"), common, reach)
    return pairs.select("row", "line", F.inline(F.filter(F.array(best), lambda b: b["dice"] >= least_dice)))


def _alike_runs(texts: DataFrame, group: list[tuple[int, Row]], reach: float, least_dice: float) -> DataFrame:
    """Runs of as many words as one of the templates has that are like one: ``row, start, end, licence, dice``.

    A text is searched in pieces that overlap by the longest template. A pair of words counts
    in the runs that start after its last occurrence and up to itself, so running sums over the
    starts give each run's different pairs, and those it shares with each template.
    """
    lengths, known = sorted({n for n, _ in group}), [row for _, row in group]
    stride = 4 * lengths[-1]
    holders: dict[str, list[int]] = {}
    for t, row in enumerate(known):
        for pair in row["pairs"]:
            holders.setdefault(pair, []).append(t)
    needed = min(math.ceil(len(row["pairs"]) / reach) for row in known)

    all_pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    piece = lambda first: F.struct(
        first.alias("first"), F.slice("pairs", first + 1, F.lit(stride + lengths[-1] - 2)).alias("pairs"))
    pieces = (
        texts.select("row", F.explode(F.array(_words(F.col("text")))).alias("words")).filter(F.size("words") > 1)
        .select("row", F.explode(F.array(F.slice(all_pairs, F.lit(1), F.size("words") - 1))).alias("pairs"))
        .select("row", F.explode(F.transform(F.sequence(F.lit(0), F.size("pairs") - 1, F.lit(stride)), piece)).alias("piece"))
        .select("row", "piece.*")
        .filter(F.size(F.array_intersect("pairs", F.lit(sorted(holders)))) >= needed)
    )
    # One row per pair of the templates, a few thousand at most.
    holders_of = F.broadcast(texts.sparkSession.createDataFrame(list(holders.items()), "pair string, holders array<int>"))
    before = Window.partitionBy("row", "first", "pair").orderBy("at")
    pairs = (
        pieces.select("row", "first", (F.size("pairs") + 1).alias("n_words"), F.posexplode("pairs").alias("at", "pair"))
        .repartition("row", "first")
        .withColumn("earlier", F.coalesce(F.lag("at").over(before), F.lit(-1)))
        .join(holders_of, "pair", "left")
    )
    step = lambda n, start, sign: F.struct(F.lit(n).alias("n"), start.alias("start"), F.lit(sign).alias("sign"))
    steps = [step(n, F.greatest(F.col("earlier") + 1, F.col("at") - n + 2, F.lit(0)), 1) for n in lengths]
    steps += [step(n, F.col("at") + 1, -1) for n in lengths]
    changes = pairs.select("row", "first", "n_words", "holders", F.inline(F.array(*steps))).groupBy(
        "row", "first", "n_words", "n", "start"
    ).agg(F.sum("sign").alias("size"), *[
        F.sum(F.when(F.array_contains("holders", t), F.col("sign")).otherwise(0)).alias(f"common{t}") for t in range(len(known))
    ])
    so_far = Window.partitionBy("row", "first", "n").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(c).over(so_far).alias(c) for c in ["size", *[f"common{t}" for t in range(len(known))]]]
    runs = changes.select("row", "first", "n_words", "n", "start", *sums).filter(
        (F.col("start") < stride) & (F.col("start") + F.col("n") <= F.col("n_words"))
    )
    best = _most_alike(known, F.col("size"), [F.col(f"common{t}") for t in range(len(known))], reach)
    runs = runs.select("row", "first", "start", "n", F.inline(F.filter(F.array(best), lambda b: b["dice"] >= least_dice)))
    # A run is never chosen over a shorter one that it holds and that is as much like a template.
    shorter = Window.partitionBy("row", "first", "start").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("rival", F.max("dice").over(shorter)).filter("rival is null or dice > rival")
    start = F.col("first") + F.col("start")
    return runs.select("row", start.alias("start"), (start + F.col("n")).alias("end"), "licence", "dice")


def _add_apart(kept: Column, run: Column) -> Column:
    """``kept`` with ``run``, unless that overlaps one of them."""
    overlaps = lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"])
    return F.when(F.exists(kept, overlaps), kept).otherwise(F.concat(kept, F.array(run)))


def _telling_pairs(templates: list[list[str]], reach: float) -> str:
    """Pattern that occurs in every passage enough like one of the ``templates``.

    Such a passage has at least 1 / ``reach`` of the template's pairs. So it has one
    of any choice of pairs that leaves out fewer than that; the longest are the rarest.
    """
    chosen = set()
    for pairs in templates:
        needed = max(1, math.ceil(len(pairs) / reach))
        chosen.update(sorted(pairs, key=lambda p: (-len(p), p))[: len(pairs) - needed + 1])
    # By first letter, so that most words are passed over after a few comparisons.
    starts = [
        first + "(?:" + "|".join(p[1:].replace(" ", "[ \n]+") for p in same) + ")"
        for first, same in itertools.groupby(sorted(chosen), key=lambda p: p[0])
    ]
    return "(?:^|[ \n])(?:" + "|".join(starts) + ")"


def _most_alike(known: list[Row], size: Column, common: list[Column], reach: float) -> Column:
    """Template with the greatest Dice coefficient to ``size`` pairs among those of a fitting size.

    ``common`` counts the pairs shared with each of the ``known`` templates.
    """
    scores = []
    for row, shared in zip(known, common):
        n = len(row["pairs"])
        dice = F.when(size.between(n / reach, n * reach), 2.0 * shared / (size + n)).otherwise(0.0)
        scores.append(F.struct(dice.alias("dice"), F.lit(-row["place"]).alias("place"), F.lit(row["licence"]).alias("licence")))
    return F.array_max(F.array(*scores))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
