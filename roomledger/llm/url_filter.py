"""URL filter: explicit rules first, then a character language-model ratio.

URLs that a rule allows or blocks teach two variable-order Markov models how
accepted and rejected URLs are spelled. A URL without a rule is judged by the
difference of its log-likelihoods per character, against a threshold calibrated
on URLs that have one but were kept from the models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.sources.tables import read_table

#: Rules as host and path; each holds for the host's subdomains and all that starts with the path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Characters of context that the longest-memory model looks back on.
ORDER = 4
#: Stand before and after a URL, so that its start and end are learnt too.
START, END = "\u0002", "\u0003"
#: One in so many URLs is kept from the models, to calibrate the threshold on.
KEPT_BACK = 5
#: Steps in which thresholds are tried during calibration.
STEPS = 400


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty when it is NULL or has no ``://``."""
    rest = F.when(F.instr(F.col(url), "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, else NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _grams(texts: DataFrame) -> DataFrame:
    """One row per character of each text: the character with the ``ORDER`` before it."""
    padded = F.concat(F.lit(START * ORDER), F.col("text"), F.lit(END))
    return texts.withColumn("_padded", padded).withColumn(
        "gram", F.explode(F.expr(f"transform(sequence(1, length(text) + 1), i -> substring(_padded, i, {ORDER + 1}))"))
    ).drop("_padded")


def _log_ratios(counts: DataFrame) -> DataFrame:
    """``gram, ratio``: log of its last character's chance when accepted over that when rejected.

    ``counts`` has every gram with its times in accepted and rejected URLs. Each
    order's estimate leans on the next shorter one, the more so the more kinds of
    characters follow its context and the rarer that context is (Witten-Bell).
    """
    shorter = None
    for order in range(ORDER + 1):
        key = F.substring("gram", ORDER - order + 1, order + 1)
        level = counts.groupBy(key.alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
        )
        level = level.withColumn("context", F.expr(f"substring(gram, 1, {order})"))
        contexts = level.groupBy("context").agg(
            *[F.sum(c).alias(f"{c}_all") for c in ("accepted", "rejected")],
            *[F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds") for c in ("accepted", "rejected")],
            F.count("*").alias("kinds"),
        )
        level = level.join(contexts, "context")
        if shorter is None:
            level = level.withColumns({f"{c}_less": 1 / F.col("kinds") for c in ("accepted", "rejected")})
        else:
            level = level.withColumn("shorter", F.expr("substring(gram, 2)")).join(shorter, "shorter")
        chance = {
            f"{c}_chance": (F.col(c) + (F.col(f"{c}_kinds") + 1) * F.col(f"{c}_less"))
            / (F.col(f"{c}_all") + F.col(f"{c}_kinds") + 1)
            for c in ("accepted", "rejected")
        }
        level = level.select("gram", *[v.alias(k) for k, v in chance.items()])
        shorter = level.toDF("shorter", "accepted_less", "rejected_less")
    return level.select("gram", F.log(F.col("accepted_chance") / F.col("rejected_chance")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """Score that best parts ``scored (score, accepted, rejected)``, both kinds weighing the same.

    Only counts per step of the score reach the driver.
    """
    low, high = scored.agg(F.min("score"), F.max("score")).first()
    if low is None or low == high:
        return 0.0
    step = F.least(F.floor((F.col("score") - low) / (high - low) * STEPS), F.lit(STEPS - 1))
    steps = scored.groupBy(step.alias("step")).agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    steps = sorted(tuple(r) for r in steps.collect())
    accepted, rejected = sum(s[1] for s in steps), sum(s[2] for s in steps)
    if not accepted or not rejected:
        return 0.0
    best, at, below_a, below_r, last = -1.0, 0.0, 0, 0, steps[0][0]
    for i, a, r in steps:
        right = (accepted - below_a) / accepted + below_r / rejected
        if right > best:
            # In the middle of the gap, if no score lies just below this step.
            best, at = right, low + (last + i) / 2 * (high - low) / STEPS
        below_a, below_r, last = below_a + a, below_r + r, i + 1
    return at


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages (page_id, url)``.

    ``verdict`` is the rule's or, without one, ``allow`` where the language models'
    ``score`` reaches the threshold, else ``block``. A URL that is NULL or has no host
    and path is blocked. The threshold is 0, where both models find a URL equally
    likely, unless URLs of both verdicts were kept back to calibrate it on.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "url_filter")
    host, path = host_and_path()
    pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(rules)
    ).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts").withColumn("text", F.concat("host", "path"))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    texts = parts.filter("text <> ''").groupBy("text").agg(
        F.sum((ruled == "allow").cast("long")).alias("accepted"), F.sum((ruled == "block").cast("long")).alias("rejected")
    ).fillna(0)
    kept_back = F.pmod(F.xxhash64("text"), F.lit(KEPT_BACK)) == 0
    grams = _grams(texts)
    # What only URLs without a verdict or kept back hold is counted as never seen.
    grams.groupBy("gram").agg(
        *[F.sum(F.when(kept_back, 0).otherwise(F.col(c))).alias(c) for c in ("accepted", "rejected")]
    ).write.parquet(f"{folder}/counts")
    ratios = _log_ratios(spark.read.parquet(f"{folder}/counts"))
    grams.join(ratios, "gram").groupBy("text").agg(
        F.avg("ratio").alias("score"), F.first("accepted").alias("accepted"), F.first("rejected").alias("rejected")
    ).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    least = _threshold(scores.filter("accepted + rejected > 0").filter(kept_back))
    learnt = F.when(F.col("score") >= least, "allow").otherwise("block")
    return parts.join(scores.select("text", "score"), "text", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, learnt).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
