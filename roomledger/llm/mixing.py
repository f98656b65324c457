"""Mixing sources to target weights by Pareto order sampling.

Every source has a target in words. Its documents are taken as often, on
average, as target and size ask, long ones somewhat more often than short ones:
whole copies for certain, and one more copy for a sample of them. The sample is the head of an order: each document's random
odds divided by its odds of inclusion. Cutting the order where the words
reach the target gives a sample of fixed size, unlike independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.llm.rows import stable_rows
from roomledger.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: No source and no document is taken more often than this.
MOST_COPIES = 3
#: Slices of each source's order whose words are summed to find the cut.
BINS = 4_096
#: Words of a document that is preferred half as much as the longest ones.
HALF_PREFERRED = 500.0


def count_words(text: str = "text") -> Column:
    """Words of a text, that is runs without whitespace; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Split the sum of ``sizes`` by weight, no share above ``most`` times its size.

    What a capped share leaves over is split again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        above = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        for i in above or open_:
            targets[i] = float(most * sizes[i]) if above else left * weights[i] / total
        left -= sum(targets[i] for i in above)
        open_ = [i for i in open_ if i in set(above) ^ set(open_)] if above else []
    return targets


def leaning(size: Column) -> Column:
    """How much a document of this many words is preferred, between 0 and 1."""
    return size / (size + F.lit(HALF_PREFERRED))


def _with_chances(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``whole`` (certain copies), ``extra`` (chance of one more) and ``place`` (in the source's order).

    A document is taken ``copies`` times the preference for it on average. Preferences of a source
    average 1 over its words, so its target is met, and leave no document above ``MOST_COPIES``. The place
    is random odds over the odds of inclusion, squeezed into the unit interval.
    """
    preferred = 1 + (1 - F.col("copies") / MOST_COPIES) * (leaning(F.col("size")) - F.col("mean_leaning"))
    expected = F.least(F.col("copies") * preferred, F.lit(float(MOST_COPIES)))
    docs = docs.withColumn("expected", expected).withColumn("whole", F.floor("expected").cast("int"))
    docs = docs.withColumn("extra", F.col("expected") - F.col("whole"))
    bits = F.pmod(F.xxhash64(F.lit(seed), F.col("number")), F.lit(2**52))
    u = (bits + F.lit(0.5)) / F.lit(float(2**52))
    odds = u / (1 - u) * (1 - F.col("extra")) / F.col("extra")
    return docs.withColumn("place", F.when(F.col("extra") > 0, odds / (1 + odds)).otherwise(1.0))


def plan_mix(sized: DataFrame, seed: int = 0) -> DataFrame:
    """One row per source saying how its documents are taken.

    ``sized`` has ``number, source, size``. Sources in code-point order, NULL
    last, weigh 1, 2, 3, 1, 2, 3 and so on. Returns ``source, source_size, target, copies``
    (mean copies of a word), ``mean_leaning`` and ``cut`` (documents placed before it get one
    copy more than their certain ones). Only the totals per source reach the driver.
    """
    spark = sized.sparkSession
    leaned = F.sum(F.col("size") * leaning(F.col("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), leaned.alias("leaned")).collect()
    totals.sort(key=lambda t: (t["source"] is None, t["source"] or ""))
    targets = share_targets([t["size"] for t in totals], [1 + i % 3 for i in range(len(totals))])
    rows = []
    for t, target in zip(totals, targets):
        copies = min(float(MOST_COPIES), target / t["size"]) if t["size"] else 0.0
        rows.append((t["source"], t["size"], target, copies, t["leaned"] / t["size"] if t["size"] else 0.0))
    sources = spark.createDataFrame(rows, "source string, source_size long, target double, copies double, mean_leaning double")
    placed = _with_chances(_join_source(sized, sources), seed).withColumn("bin", F.floor(F.col("place") * BINS))
    of_source = Window.partitionBy("source")
    words = F.coalesce(F.sum(F.when(F.col("extra") > 0, F.col("size"))), F.lit(0))
    bins = placed.groupBy("source", "bin", "target").agg(words.alias("words"), F.sum(F.col("whole") * F.col("size")).alias("certain"))
    need = F.least(F.col("target") - F.sum("certain").over(of_source), F.sum("words").over(of_source))
    bins = bins.withColumn("need", need).withColumn("before", F.sum("words").over(of_source.orderBy("bin")) - F.col("words"))
    # The slice in which the words reach the need; its documents are looked at one by one.
    last = bins.filter("before < need and before + words >= need").select("source", "bin", "before", "need")
    near = placed.filter("extra > 0").select("source", "bin", "place", "number", "size")
    near = near.join(
        last.toDF("source_", "bin_", "before", "need"),
        F.col("source").eqNullSafe(F.col("source_")) & (F.col("bin") == F.col("bin_")),
    )
    by_place = Window.partitionBy("source").orderBy("place", "number").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(by_place) - F.col("size") / 2
    cuts = (
        near.withColumn("out", middle > F.col("need"))
        .groupBy(F.col("source").alias("source_"))
        .agg(F.coalesce(F.min(F.when(F.col("out"), F.col("place"))), (F.max("bin") + 1) / BINS).alias("cut"))
    )
    return sources.join(cuts, F.col("source").eqNullSafe(F.col("source_")), "left").select(
        *sources.columns, F.coalesce("cut", F.lit(0.0)).alias("cut")
    )


def _join_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with the row of ``plan`` for their source; NULL is a source too."""
    plan = plan.withColumnRenamed("source", "_source")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _sized(rows: DataFrame, number: str, *more: Column) -> DataFrame:
    return rows.select(F.col(number).alias("number"), F.col("source").cast("string").alias("source"), count_words().alias("size"), *more)


def _taken(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The rows with ``times``, how often the mix takes them."""
    chances = _with_chances(_join_source(sized, plan), seed)
    return chances.withColumn("times", F.col("whole") + ((F.col("extra") > 0) & (F.col("place") < F.col("cut"))).cast("int"))


def _planned(docs: DataFrame, seed: int) -> tuple[DataFrame, str, DataFrame, DataFrame]:
    """The rows, the column that numbers them, their stored sizes, and the stored plan."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    rows, number = stable_rows(docs, folder)
    _sized(rows, number, F.col("doc_id")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    plan_mix(sized, seed).write.parquet(f"{folder}/plan")
    return rows, number, sized, spark.read.parquet(f"{folder}/plan")


def mix_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken``, in words.

    A document without words, or of a source without any, is taken with 0 words; a NULL text has
    none. Rows with a missing or repeated ``doc_id`` are documents of their own. The same rows and
    ``seed`` always give the same mix.
    """
    _, _, sized, plan = _planned(docs, seed)
    mixed = _taken(sized, plan, seed)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it, columns unchanged.

    Takes what :func:`mix_sizes` lists. Documents without words, NULL texts among them, are drawn
    like the others of their source but add nothing to its target.
    """
    rows, number, _, plan = _planned(docs, seed)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    mixed = _taken(_sized(rows, number, whole), plan, seed)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("doc.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the mix takes of every document when the sources weigh 1, 2, 3 in turn."""
    return mix_sizes(read_table(spark, sf_dir, "documents"))
