"""Admin changes to parent keys: deletes and re-keys applied in time order.

A change's outcome depends on which keys are taken at the moment it is made,
and that depends on the outcomes of earlier changes to the same keys. Changes
that share no key, not even over other changes, cannot affect each other. So the
log is parted into such groups, and :func:`replay` goes through each in time
order, many groups at once in different tasks.

A group too large for one task is decided by a fixpoint over its changes instead:

1. every change becomes one key event for the key it acts on and, for a
   re-key, one for the key it moves to;
2. given the current guess of outcomes, a window per key gives whether the
   key is taken just before each event (the effect of the last applied event
   on it, else whether a parent held it at the start);
3. outcomes are recomputed from those states.

Each pass fixes at least the next layer of dependent changes, so the guess stops
changing exactly when it equals the sequential replay. Each pass is a join, a
window and an aggregate, never a collect, and its result is checkpointed to keep
the plan short. Chains of applied re-keys are then followed with pointer jumping
(log-many self-joins) to map every original parent to its final key.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.operators.components import connected_components

# Ship this module's helpers with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

APPLIED = "applied"
NOOP = "noop"
REJECTED = "rejected"

#: Changes of one group, and changes and parents together, that one task replays at most or about.
MOST_IN_GROUP = 500_000
ROWS_PER_TASK = 100_000


class Replay(NamedTuple):
    """What a change log does to the parents.

    ``outcomes``: ``change_id, outcome``. ``removals``: ``key, change_id``, the first applied change that
    frees each key. ``parents``: ``original_id, final_id, hops, deleted`` of every starting parent.
    """

    outcomes: DataFrame
    removals: DataFrame
    parents: DataFrame


def normalize_changes(changes: DataFrame) -> DataFrame:
    """``(change_id, room_id, action, new_id, changed_at)`` with action lower-cased and trimmed."""
    return changes.select(
        "change_id",
        "room_id",
        F.lower(F.trim(F.col("action"))).alias("action"),
        "new_id",
        "changed_at",
    )


def key_events(changes: DataFrame, start_keys: DataFrame) -> DataFrame:
    """One row per key a change touches: ``(key, changed_at, change_id, role, held_at_start)``.

    ``role`` is ``from`` for the key a change acts on and ``to`` for the key a
    re-key moves onto (only when that key is known and differs).
    """
    acts = changes.select(
        F.col("room_id").alias("key"), "changed_at", "change_id", F.lit("from").alias("role")
    )
    moves = changes.filter(
        (F.col("action") == "rekey")
        & F.col("new_id").isNotNull()
        & (F.col("new_id") != F.col("room_id"))
    ).select(F.col("new_id").alias("key"), "changed_at", "change_id", F.lit("to").alias("role"))
    held = start_keys.select(F.col(start_keys.columns[0]).alias("key")).distinct().withColumn(
        "held_at_start", F.lit(True)
    )
    return (
        acts.unionByName(moves)
        .join(held, "key", "left")
        .withColumn("held_at_start", F.coalesce(F.col("held_at_start"), F.lit(False)))
    )


def _decide(action, from_held, to_held):
    """Outcome of one change from the state of its keys just before it."""
    return (
        F.when(~from_held, F.lit(REJECTED))
        .when(F.col("action") == "delete", F.lit(APPLIED))
        .when(F.col("action") != "rekey", F.lit(REJECTED))
        .when(F.col("new_id").isNull(), F.lit(REJECTED))
        .when(F.col("new_id") == F.col("room_id"), F.lit(NOOP))
        .when(to_held, F.lit(REJECTED))
        .otherwise(F.lit(APPLIED))
    )


def _outcomes_from(changes: DataFrame, events: DataFrame, guess: DataFrame | None) -> DataFrame:
    """One pass: outcomes implied by the key states that ``guess`` produces."""
    if guess is None:
        effects = events.withColumn("effect", F.lit(None).cast("boolean"))
    else:
        applied = guess.select("change_id", (F.col("outcome") == APPLIED).alias("_applied"))
        effects = events.join(applied, "change_id").withColumn(
            "effect", F.when(F.col("_applied"), F.col("role") == "to")
        )
    before = Window.partitionBy("key").orderBy("changed_at", "change_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    states = effects.withColumn(
        "held", F.coalesce(F.last("effect", ignorenulls=True).over(before), F.col("held_at_start"))
    )
    per_change = states.groupBy("change_id").agg(
        F.max(F.when(F.col("role") == "from", F.col("held"))).alias("from_held"),
        F.max(F.when(F.col("role") == "to", F.col("held"))).alias("to_held"),
    )
    decided = changes.join(per_change, "change_id").withColumn(
        "outcome",
        _decide(
            F.col("action"),
            F.coalesce(F.col("from_held"), F.lit(False)),
            F.coalesce(F.col("to_held"), F.lit(False)),
        ),
    )
    return decided.select("change_id", "room_id", "action", "new_id", "changed_at", "outcome")


def change_outcomes(changes: DataFrame, start_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of every change when the log is replayed in ``(changed_at, change_id)`` order.

    ``start_keys`` holds the parent keys present before the first change
    (first column). Returns the outcomes ``(change_id, room_id, action,
    new_id, changed_at, outcome)`` and the key events with their final
    ``outcome``, both checkpointed. Needs a checkpoint directory.
    """
    changes = normalize_changes(changes).checkpoint()
    events = key_events(changes, start_keys).checkpoint()
    guess = _outcomes_from(changes, events, None).checkpoint()
    while True:
        nxt = _outcomes_from(changes, events, guess).checkpoint()
        moved = nxt.alias("n").join(guess.alias("g"), "change_id").filter(
            F.col("n.outcome") != F.col("g.outcome")
        )
        if moved.isEmpty():
            break
        guess = nxt
    marked = events.join(nxt.select("change_id", "action", "new_id", "outcome"), "change_id")
    return nxt, marked


def first_removals(events: DataFrame) -> DataFrame:
    """``(key, change_id)``: the first applied change that frees each key."""
    w = Window.partitionBy("key").orderBy("changed_at", "change_id")
    frees = events.filter((F.col("outcome") == APPLIED) & (F.col("role") == "from"))
    return (
        frees.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("key", "change_id")
    )


def resolve_chains(events: DataFrame, start_keys: DataFrame) -> DataFrame:
    """Final key of every starting parent: ``(original_id, final_id, hops, deleted)``.

    A parent's chain starts at the first applied change on its starting key;
    after a re-key onto key ``y`` the chain continues with the next applied
    change on ``y``. Chains are collapsed with pointer jumping, so a chain of
    length ``n`` costs ``log2(n)`` self-joins.
    """
    applied = events.filter(F.col("outcome") == APPLIED)
    by_key = Window.partitionBy("key").orderBy("changed_at", "change_id")
    ordered = applied.withColumn("_next", F.lead("change_id").over(by_key)).withColumn(
        "_first", F.row_number().over(by_key) == 1
    )
    # Each applied change is one node; a re-key points at the next change on its new key.
    nodes = (
        ordered.groupBy("change_id")
        .agg(
            F.first("action").alias("action"),
            F.first("new_id").alias("new_id"),
            F.max(F.when(F.col("role") == "to", F.col("_next"))).alias("ptr"),
        )
        .select(
            "change_id",
            "ptr",
            F.when(F.col("action") == "rekey", F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
            F.col("change_id").alias("last"),
        )
        .checkpoint()
    )
    while not nodes.filter(F.col("ptr").isNotNull()).isEmpty():
        hop = nodes.select(
            F.col("change_id").alias("_cid"),
            F.col("ptr").alias("_ptr"),
            F.col("hops").alias("_hops"),
            F.col("last").alias("_last"),
        )
        nodes = (
            nodes.join(hop, nodes["ptr"] == hop["_cid"], "left")
            .select(
                "change_id",
                F.when(F.col("ptr").isNotNull(), F.col("_ptr")).alias("ptr"),
                (F.col("hops") + F.coalesce(F.col("_hops"), F.lit(0))).alias("hops"),
                F.coalesce(F.col("_last"), F.col("last")).alias("last"),
            )
            .checkpoint()
        )
    ends = applied.filter(F.col("role") == "from").select(
        F.col("change_id").alias("last"), F.col("action").alias("end_action"), F.col("new_id").alias("end_id")
    )
    chains = nodes.join(ends, "last").select(
        F.col("change_id").alias("first_change"), "hops", "end_action", "end_id"
    )
    starts = ordered.filter(F.col("_first") & (F.col("role") == "from")).select(
        "key", F.col("change_id").alias("first_change")
    )
    originals = start_keys.select(F.col(start_keys.columns[0]).alias("original_id")).distinct()
    resolved = originals.join(starts, originals["original_id"] == starts["key"], "left").join(
        chains, "first_change", "left"
    )
    deleted = F.coalesce(F.col("end_action") == "delete", F.lit(False))
    return resolved.select(
        "original_id",
        F.when(F.col("first_change").isNull(), F.col("original_id"))
        .when(~deleted, F.col("end_id"))
        .alias("final_id"),
        F.coalesce(F.col("hops"), F.lit(0)).cast("bigint").alias("hops"),
        deleted.alias("deleted"),
    )


def replay_in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """Go through changes in time order, given with the starting parents whose keys they touch.

    Rows without a ``change_id`` are parents, whose key is ``room_id``. The result has a row per
    change (``outcome``, and ``frees`` if it is the first to free its key) and one per parent.
    """
    is_parent = rows["outcome"] == "parent"
    start_of = {key: key for key in rows.loc[is_parent, "room_id"].tolist()}
    hops, deleted, freed, out = dict.fromkeys(start_of, 0), set(), set(), []
    log = rows[~is_parent].sort_values(["changed_at", "change_id"], na_position="first")
    for change, key, action, new, known in zip(*(log[c].tolist() for c in ("change_id", "room_id", "action", "new_id", "has_new"))):
        if key not in start_of or action not in ("delete", "rekey") or action == "rekey" and not known:
            outcome = REJECTED
        elif action == "rekey" and new == key:
            outcome = NOOP
        elif action == "rekey" and new in start_of:
            outcome = REJECTED
        else:
            outcome, parent = APPLIED, start_of.pop(key)
            if action == "rekey":
                start_of[new] = parent
                hops[parent] += 1
            else:
                deleted.add(parent)
        frees = outcome == APPLIED and key not in freed
        if frees:
            freed.add(key)
        out.append((change, key, outcome, frees, 0, 0))
    ends = {parent: key for key, parent in start_of.items()}
    out += [(0, p, "deleted" if p in deleted else "parent", False, ends.get(p, 0), n) for p, n in hops.items()]
    return pd.DataFrame(out, columns=["change_id", "key", "outcome", "frees", "final_id", "hops"])


def replay(changes: DataFrame, start_keys: DataFrame, most_in_group: int = MOST_IN_GROUP) -> Replay:
    """Replay the log in ``(changed_at, change_id)`` order against the parents of ``start_keys`` (first column).

    The work of a task grows with its changes, however long they depend on one another.
    """
    spark = changes.sparkSession
    folder = run_folder(spark, "replay")
    log = normalize_changes(changes)
    start = start_keys.select(F.col(start_keys.columns[0]).alias("key")).filter("key is not null").distinct()
    moves = log.filter("action = 'rekey' and new_id <> room_id").select("room_id", "new_id")
    linked = connected_components(moves, f"{folder}/groups").toDF("key", "_group")
    # A key that no re-key links with another is a group of its own.
    group = F.coalesce("_group", "key").alias("group")
    touched = log.select(F.explode(F.array("room_id", "new_id")).alias("key")).filter("key is not null").distinct()
    grouped_keys = start.join(touched, "key").join(linked, "key", "left").select("key", group)
    grouped = log.join(linked, log["room_id"] == linked["key"], "left").select(
        log["*"], F.coalesce("_group", "room_id").alias("group")
    )
    grouped.write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    sizes = grouped.groupBy("group").count()
    # At most one group for every ``most_in_group`` changes reaches the driver.
    large = F.collect_list(F.when(F.col("count") > most_in_group, F.col("group")))
    total, large = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), large).first()
    tasks = max(1, -(-total // ROWS_PER_TASK))

    def part(df: DataFrame, of_large: bool) -> DataFrame:
        is_large = F.coalesce(F.col("group").isin(large), F.lit(False))
        return df.filter(is_large if of_large else ~is_large) if large else df

    none = F.lit(None)
    rows = part(grouped, False).select(
        "group", "change_id", F.coalesce("room_id", F.lit(0)).alias("room_id"),
        F.when(F.col("room_id").isNotNull(), F.col("action")).alias("action"), "changed_at",
        F.coalesce("new_id", F.lit(0)).alias("new_id"), F.col("new_id").isNotNull().alias("has_new"), none.cast("string").alias("outcome"),
    ).unionByName(
        part(grouped_keys, False).select(
            "group", F.lit(0).cast("long").alias("change_id"), F.col("key").alias("room_id"), none.cast("string").alias("action"),
            none.cast("timestamp").alias("changed_at"), F.lit(0).cast("long").alias("new_id"), F.lit(False).alias("has_new"),
            F.lit("parent").alias("outcome"),
        )
    )
    done = rows.groupBy(F.pmod(F.hash("group"), F.lit(tasks)).alias("task")).applyInPandas(
        replay_in_order, "change_id long, key long, outcome string, frees boolean, final_id long, hops long"
    )
    done.write.parquet(f"{folder}/done")
    done = spark.read.parquet(f"{folder}/done")

    is_parent = F.col("outcome").isin("parent", "deleted")
    outcomes = done.filter(~is_parent).select("change_id", "outcome")
    removals = done.filter("frees").select("key", "change_id")
    parents = done.filter(is_parent).select(
        F.col("key").alias("original_id"), F.when(F.col("outcome") == "parent", F.col("final_id")).alias("final_id"),
        "hops", (F.col("outcome") == "deleted").alias("deleted"),
    )
    if large:
        keys = part(grouped_keys, True).select("key")
        decided, events = change_outcomes(part(grouped, True).drop("group"), keys)
        outcomes = outcomes.unionByName(decided.select("change_id", "outcome"))
        removals = removals.unionByName(first_removals(events))
        parents = parents.unionByName(resolve_chains(events, keys))
    untouched = start.join(touched, "key", "left_anti").select(
        F.col("key").alias("original_id"), F.col("key").alias("final_id"), F.lit(0).cast("long").alias("hops"), F.lit(False).alias("deleted")
    )
    return Replay(outcomes, removals, parents.unionByName(untouched))
