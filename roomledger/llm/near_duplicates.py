"""Near-duplicate documents by SuperMinHash signatures, banding, full verification and union-find.

The steps, each a Spark stage whose result is written to shared storage:

1. Sketch every text: its set of word shingles gives a fingerprint of the whole
   set and a SuperMinHash signature cut into bands. Equal sets are one class
   from here on, so thousands of copies cost one row.
2. Classes that share a band are candidates. Candidate groups are the connected
   components of those meetings.
3. The full sets of each group's documents meet once and are compared there. A
   group too heavy for one task is cut into blocks, and every pair of blocks is
   compared, so no link is lost. Only a spanning forest of the links leaves the
   task, never all pairs.
4. The links' components are the groups of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.llm.rows import keyed_rows, without_rows
from roomledger.llm.words import id_text, mix, shingle_set
from roomledger.operators.components import connected_components
from roomledger.sources.tables import read_table

#: Values of a signature, more only where low thresholds need them.
SLOTS = 256
#: Linked sets that share no band, at most, at the threshold itself.
MOST_MISSED = 1e-4
#: Shingles sketched together, which bounds the arrays of a task.
CHUNK = 40_000
#: Weight of one block of a candidate group: shingles, plus DOC_WEIGHT for each document.
BLOCK_WEIGHT, DOC_WEIGHT = 100_000, 100
#: Candidate ids up to this number (about 100 MB) are sent to every task rather than shuffling the texts.
BROADCAST_IDS = 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALT = np.uint64(0xD1B54A32D192ED03)
_EMPTY = np.uint64(2**64 - 1)


def banding(percent: int) -> tuple[int, int]:
    """Bands, and signature values in each, that let sets with an overlap of ``percent`` meet.

    Longer bands bring fewer unlike sets together, so they are as long as
    ``SLOTS`` and ``MOST_MISSED`` allow.
    """
    for rows in range(SLOTS, 0, -1):
        alike = (percent / 100) ** rows
        bands = math.ceil(math.log(MOST_MISSED) / math.log1p(-alike)) if alike > 1e-9 else SLOTS + 1
        if bands * rows <= SLOTS:
            return SLOTS // rows, rows
    return bands, 1


def signatures(elements: np.ndarray, owner: np.ndarray, n_sets: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each set, one row of ``slots`` values per set.

    Every element ranks the slots by its own random permutation and offers
    rank + random fraction to each; a slot keeps the least offer. Offers of a
    later rank are always greater, so a set is finished as soon as all of its
    slots have one, after very few ranks for large sets. The elements, in order of
    ``owner``, are taken ``CHUNK`` at a time: the least offer of a set is that of its parts.
    """
    best = np.full((n_sets, slots), _EMPTY, np.uint64)
    for start in range(0, len(elements), CHUNK):
        mine = owner[start : start + CHUNK]
        low, high = int(mine[0]), int(mine[-1]) + 1
        part = _signatures(elements[start : start + CHUNK], mine - low, high - low, slots)
        np.minimum(best[low:high], part, out=best[low:high])
    return best


def _signatures(elements: np.ndarray, owner: np.ndarray, n_sets: int, slots: int) -> np.ndarray:
    best = np.full(n_sets * slots, _EMPTY, np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
    state = elements.copy()
    row = np.arange(len(elements))
    open_sets = np.unique(owner)
    for rank in range(slots):
        state = mix(state + _STEP)
        pick = rank + (mix(state ^ _SALT) % np.uint64(slots - rank)).astype(np.int64)
        slot = order[row, pick].astype(np.int64)
        order[row, pick] = order[row, rank]
        offer = (np.uint64(rank) << np.uint64(52)) | (state >> np.uint64(12))
        np.minimum.at(best, owner * slots + slot, offer)
        left = (best.reshape(n_sets, slots)[open_sets] == _EMPTY).any(axis=1)
        if not left.all():
            open_sets = open_sets[left]
            going = np.isin(owner, open_sets)
            state, row, owner = state[going], row[going], owner[going]
        if not len(open_sets):
            break
    return best.reshape(n_sets, slots)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of ``rows`` consecutive signature values, different in each band."""
    parts = signature.reshape(len(signature), bands, rows)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys * _STEP + parts[:, :, k])
    return keys.view(np.int64)


def _sketch(shingle: int, least: int, n_bands: int, rows: int):
    """Task that turns texts into set size, set fingerprint and band keys."""

    def chunk(ids: list, sets: list[np.ndarray]) -> pd.DataFrame:
        wanted = [i for i, s in enumerate(sets) if len(s) >= least]
        bands: list = [None] * len(sets)
        if wanted:
            owner = np.repeat(np.arange(len(wanted)), [len(sets[i]) for i in wanted])
            elements = np.concatenate([sets[i] for i in wanted])
            keys = band_keys(signatures(elements, owner, len(wanted), n_bands * rows), n_bands, rows)
            for i, k in zip(wanted, keys):
                bands[i] = k
        marks = [(int(s.sum()), int(mix(s ^ _SALT).sum())) if len(s) else (0, 0) for s in sets]
        prints = np.array(marks, np.uint64).view(np.int64)
        return pd.DataFrame(
            {
                "doc_id": ids,
                "n_shingles": [len(s) for s in sets],
                "print_a": prints[:, 0],
                "print_b": prints[:, 1],
                "bands": bands,
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sets, total = [], [], 0
            for i, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids.append(i)
                sets.append(shingle_set(text, shingle))
                total += len(sets[-1])
                if total >= CHUNK or len(ids) >= 2_000:
                    yield chunk(ids, sets)
                    ids, sets, total = [], [], 0
            if ids:
                yield chunk(ids, sets)

    return run


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning forest of the links between ``sets``.

    Two sets are linked when their common shingles are at least ``percent``
    of their union. Each set reached is compared with those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    mine = np.zeros(codes.max() + 1, np.int64)
    todo = np.ones(len(sets), bool)
    links = []
    for seed in range(len(sets)):
        queue = [seed] if todo[seed] else []
        todo[seed] = False
        while queue:
            q = queue.pop()
            if not todo.any():
                break
            own = codes[starts[q] : starts[q] + sizes[q]]
            mine[own] = 1
            common = np.add.reduceat(mine[codes], starts)
            mine[own] = 0
            near = todo & (100 * common >= percent * (sizes + sizes[q] - common))
            found = np.flatnonzero(near)
            todo[found] = False
            links += [(int(ids[f]), int(ids[q])) for f in found]
            queue += found.tolist()
    return links


def _link_group(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        links = np.array(link_sets(group["doc_id"].to_numpy(), sets, percent), np.int64)
        links = links.reshape(-1, 2)
        return pd.DataFrame({"u": links[:, 0], "v": links[:, 1]})

    return run


def _with_shingles(shingle: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.iloc[start : start + 500].copy()
                batch["shingles"] = [shingle_set(t, shingle).tobytes() for t in batch.pop("text")]
                yield batch

    return run


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest ``doc_id`` it reaches over links) and ``kept``
    (it is that document). A text that is NULL or has no words is linked with
    nothing. Rows that repeat a ``doc_id`` belong to one document and share its
    group. Rows without a ``doc_id`` cannot be linked: they have no component and
    are kept. Any two linked sets share a band with probability above 0.9999,
    those just at the threshold too.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Smaller sets can only be linked with equal ones.
    least = -(-percent // (100 - percent))
    sketches = _stored(
        docs.select(id_text("doc_id"), "text").mapInPandas(
            _sketch(shingle, least, *banding(percent)),
            "doc_id string, n_shingles long, print_a long, print_b long, bands array<long>",
        ).withColumn("doc_id", F.col("doc_id").cast("long")),
        f"{folder}/sketches",
    )
    prints = ["n_shingles", "print_a", "print_b"]
    filled = sketches.filter("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy(*prints).agg(F.min("doc_id").alias("doc_id"))
    heads = filled.filter("bands is not null").join(classes, ["doc_id", *prints])
    meetings = heads.select("doc_id", F.explode("bands").alias("band"))
    first = meetings.groupBy("band").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("last"))
    met = meetings.join(first.filter("v < last"), "band").select(F.col("doc_id").alias("u"), "v")
    groups = connected_components(met, f"{folder}/candidates")

    weight = F.col("n_shingles") + DOC_WEIGHT
    members = groups.join(
        filled.groupBy(F.col("doc_id").alias("node")).agg(F.max(weight).alias("weight")), "node"
    )
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("weight") / BLOCK_WEIGHT).cast("int").alias("blocks")
    )
    members = _stored(
        members.join(blocks, "component").select(
            F.col("node").alias("doc_id"), F.col("component").alias("candidates"), "blocks"
        ),
        f"{folder}/members",
    )
    if members.count() <= BROADCAST_IDS:
        members = F.broadcast(members)
    sets = docs.join(members, "doc_id").mapInPandas(
        _with_shingles(shingle), "doc_id long, candidates long, blocks int, shingles binary"
    )
    block = F.expr("pmod(xxhash64(doc_id), blocks)")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.expr("filter(sequence(0, blocks - 1), b -> b <> block)")
    )
    units = (
        sets.withColumn("block", block)
        .withColumn("other", F.explode(pairs))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("doc_id", "shingles", "candidates", "low", "high")
    )
    links = units.groupBy("candidates", "low", "high").applyInPandas(
        _link_group(percent), "u long, v long"
    )
    linked = connected_components(links, f"{folder}/links")

    labelled = classes.join(linked, classes["doc_id"] == linked["node"], "left").select(
        *prints, F.coalesce("component", "doc_id").alias("component")
    )
    out = sketches.select("doc_id", *prints).join(labelled, prints, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest ``doc_id``.

    Rows with a missing or repeated ``doc_id`` are documents of their own, so of equal
    ones only one stays. A document with an id is kept before one without.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    rows, key = keyed_rows(docs, folder)
    groups = near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text"), shingle, percent)
    groups = groups.select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    groups = _stored(groups.join(rows.select(key, "doc_id"), key), f"{folder}/groups")
    kept = groups.groupBy("component_id").agg(F.min_by(key, order).alias(key))
    dropped = groups.select(key).join(kept, key, "left_anti")
    return without_rows(rows, key, dropped, folder).select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, overlap of 85 % or more."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle=3, percent=85)
