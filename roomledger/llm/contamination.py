"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when long passages of the item cover most of
it, in whatever order they stand in the document. Shared five-word seeds tell
which document and item to compare; the longest common passage is marked first,
then the longest among the words still free, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.llm.rows import keyed_rows, without_rows
from roomledger.llm.words import ALNUM_BYTES, id_text, split_words, text_bytes, windows
from roomledger.sources.tables import read_table

#: Shortest passage, in words, that counts as copied.
LEAST_MATCH = 5
#: Share of an item's words that copied passages must cover.
LEAST_COVERAGE = 0.8
#: Benchmark text compared in one pass over the documents; a larger benchmark takes several.
BLOCK_BYTES = 50_000_000


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words, punctuation left out."""
    return split_words(text_bytes((text or "").lower()), ALNUM_BYTES).hashes


def tile(doc_at: np.ndarray, item_at: np.ndarray, doc_len: int, item_len: int, least: int) -> list[int]:
    """Lengths of the tiles, longest first.

    ``doc_at`` and ``item_at`` are the places where document and item share a
    seed of ``least`` words. Seeds that follow one another on a diagonal make up
    one passage. A word of either text belongs to one tile at most.
    """
    free_doc, free_item = np.ones(doc_len, bool), np.ones(item_len, bool)
    order = np.lexsort((item_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    tiles = []
    while len(doc_at):
        diagonal = doc_at - item_at
        new = np.ones(len(doc_at), bool)
        new[1:] = (np.diff(diagonal) != 0) | (np.diff(item_at) != 1)
        first = np.flatnonzero(new)
        lengths = np.diff(np.append(first, len(doc_at))) + least - 1
        longest = lengths.max()
        for f in first[lengths == longest]:
            d, i = doc_at[f], item_at[f]
            if free_doc[d : d + longest].all() and free_item[i : i + longest].all():
                free_doc[d : d + longest] = False
                free_item[i : i + longest] = False
                tiles.append(int(longest))
        # Keep the seeds none of whose words is marked.
        used_doc = np.append(0, np.cumsum(~free_doc))
        used_item = np.append(0, np.cumsum(~free_item))
        open_ = (used_doc[doc_at + least] == used_doc[doc_at]) & (
            used_item[item_at + least] == used_item[item_at]
        )
        doc_at, item_at = doc_at[open_], item_at[open_]
    return tiles


class Seeds:
    """Every seed of a block of benchmark items with the places where it stands."""

    def __init__(self, items: list[tuple[object, np.ndarray]], least: int) -> None:
        self.least = least
        self.names = [name for name, _ in items]
        self.lengths = np.array([len(words) for _, words in items])
        # An item shorter than a seed is looked for as a whole.
        self.short: dict[int, list[tuple[int, np.uint64]]] = {}
        hashes, item, place = [], [], []
        for i, (_, words) in enumerate(items):
            if 0 < len(words) < least:
                self.short.setdefault(len(words), []).append((i, windows(words, len(words))[0]))
            found = windows(words, least)
            hashes.append(found)
            item.append(np.full(len(found), i))
            place.append(np.arange(len(found)))
        hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.concatenate([*item, np.zeros(0, np.int64)])[order].astype(np.int64)
        self.place = np.concatenate([*place, np.zeros(0, np.int64)])[order].astype(np.int64)

    def matches(self, words: np.ndarray, least_coverage: float) -> Iterator[tuple[int, int, int]]:
        """Leaked items of a text: item number, covered words and number of tiles."""
        for length, items in self.short.items():
            if len(words) >= length:
                there = windows(words, length)
                yield from ((i, length, 1) for i, h in items if (there == h).any())
        seeds = windows(words, self.least)
        low = np.searchsorted(self.hashes, seeds, side="left")
        high = np.searchsorted(self.hashes, seeds, side="right")
        at = np.flatnonzero(high > low)
        if not len(at):
            return
        times = (high - low)[at]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found = np.repeat(low[at], times) + within
        doc_at, item, item_at = np.repeat(at, times), self.item[found], self.place[found]
        for i in np.unique(item):
            mine = item == i
            length = int(self.lengths[i])
            reach = np.zeros(length + 1, np.int64)
            starts = np.unique(item_at[mine])
            np.add.at(reach, starts, 1)
            np.add.at(reach, np.minimum(starts + self.least, length), -1)
            # No tiling covers words that no seed covers.
            if (np.cumsum(reach)[:-1] > 0).sum() < least_coverage * length:
                continue
            tiles = tile(doc_at[mine], item_at[mine], len(words), length, self.least)
            if sum(tiles) >= least_coverage * length:
                yield int(i), sum(tiles), len(tiles)


def _search(seeds: Seeds, least_coverage: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, seeds.names[i], covered, int(seeds.lengths[i]), tiles)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for i, covered, tiles in seeds.matches(tokens(text), least_coverage)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "covered", "item_words", "tiles"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_match: int = LEAST_MATCH,
               least_coverage: float = LEAST_COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` ``item_id, text``; other columns
    are ignored. Returns ``doc_id, item_id, covered`` (item words in copied passages),
    ``item_words`` and ``tiles`` (number of passages), one row per pair and repeated
    row. Passages have ``least_match`` words or more and cover ``least_coverage`` of the
    item; an item shorter than that must occur as a whole. NULL and empty texts
    match nothing.

    The benchmark is sent to the tasks in blocks of at most about ``block_bytes``,
    one pass over the documents each, so its size is bounded however it grows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = "doc_id string, item_id string, covered long, item_words long, tiles long"
    docs = docs.select(id_text("doc_id"), "text").filter("text is not null")
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        if rows:
            seeds = Seeds([(r["item_id"], tokens(r["text"])) for r in rows], least_match)
            found = found.union(docs.mapInPandas(_search(seeds, least_coverage), schema))
    return found.withColumns({"doc_id": F.col("doc_id").cast("long"), "item_id": F.col("item_id").cast(kind)})


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, each judged by its own text whatever its ``doc_id``.

    NULL and empty texts contain none and stay.
    """
    folder = run_folder(docs.sparkSession, "contamination")
    rows, key = keyed_rows(docs, folder)
    leaked = find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), benchmark)
    leaked = leaked.select(F.col("doc_id").alias(key)).distinct()
    return without_rows(rows, key, leaked, folder).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
