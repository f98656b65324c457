"""Personal data in texts: known formats, and identifiers found by their context.

E-mail and IP addresses, payment cards and phone numbers are found by format, secrets by
the name they are assigned to, as in ``token = "..."``. They also seed a search for identifiers of unknown format. The two words before a
known identifier make a lexical pattern. A pattern is trusted as far as what
follows it, anywhere in the corpus, is known to be personal; an unknown identifier is
trusted as far as the best pattern before it. After some rounds of this on the graph of
patterns and identifiers, the identifiers that are trusted by then make patterns in their
turn. When these bring in no new ones, the trusted identifiers join the spans.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.config import run_folder
from roomledger.llm.words import ALNUM_BYTES, id_text, split_words, text_bytes, windows
from roomledger.sources.tables import read_table

#: Kinds of spans in the order that parts spans with the same start.
KINDS = ["email", "ip", "card", "phone", "secret", "identifier"]
#: Rounds of scoring after new patterns, different trusted identifiers a pattern needs, and the trust that counts.
ROUNDS, LEAST_SEEDS, LEAST_TRUST = 3, 5, 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Each match takes whole runs of digits, so it can only start where one starts.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_SECRET = re.compile(
    r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key|private[_-]?key)[\x20\t]{0,3}[=:][\x20\t]{0,3}[\"']?([A-Za-z0-9+/=_.-]{16,})"
)
# Runs of characters that hold two digits; a match can only start where a run does, so each is looked at once.
_RUN = re.compile(r"(?<![A-Za-z0-9._/-])[A-Za-z._/-]*+[0-9][A-Za-z._/-]*+[0-9][A-Za-z0-9._/-]*+")
_MARKS = "._/-"
SECRET, UNKNOWN = KINDS.index("secret"), KINDS.index("identifier")
#: Patterns whose occurrences are counted in one pass over the texts; more take several passes.
PATTERN_BLOCK = 5_000_000
_PATTERN_WORDS = 2
_LOOK_BACK = 80


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each found from its @, so that long runs without one cost nothing."""
    taken, at = 0, text.find("@")
    while at >= 0:
        before = text[taken:at]
        start = taken + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        taken = domain.end() if domain else at + 1
        at = text.find("@", taken)


def find_known(text: str) -> list[tuple[int, int, int]]:
    """Spans of known format as start, place in ``KINDS`` and end, sorted."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.findall(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_codes(text: str) -> Iterator[tuple[int, int]]:
    """Codes of five characters or more with two digits or more that stand apart from other words."""
    for m in _RUN.finditer(text):
        start = m.end() - len(m[0].lstrip(_MARKS))
        end = m.start() + len(m[0].rstrip(_MARKS))
        if end - start < 5:
            continue
        before, after = text[start - 1 : start], text[end : end + 1]
        if not (before and (before.isalnum() or before in "_@.+-") or after and (after.isalnum() or after in "_@")):
            yield start, end


def _hashes(text: str) -> np.ndarray:
    return split_words(text_bytes(text.lower()), ALNUM_BYTES).hashes


def _pattern(text: str, start: int) -> int | None:
    """Hash of the two words before ``start``."""
    words = _hashes(text[max(0, start - _LOOK_BACK) : start])[-_PATTERN_WORDS:]
    found = windows(words, _PATTERN_WORDS)
    return int(found.view(np.int64)[0]) if len(found) else None


def _value(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.lower().encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Known spans of each text, and its unknown codes, with their patterns."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            text = text or ""
            known = find_known(text)
            certain = sorted(known + [(m.start(1), SECRET, m.end(1)) for m in _SECRET.finditer(text)])
            seen = [(s, k, e, _pattern(text, s), _value(text[s:e])) for s, k, e in certain]
            at = 0
            for start, end in find_codes(text):
                while at < len(certain) and certain[at][2] <= start:
                    at += 1
                if at == len(certain) or certain[at][0] >= end:
                    seen.append((start, UNKNOWN, end, _pattern(text, start), _value(text[start:end])))
            counts = Counter(k for _, k, _ in known)
            listed = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in known)
            digest = hashlib.sha256(listed.encode()).hexdigest()
            out.append((row, doc_id, *(counts[k] for k in range(len(COUNTS))), digest, seen))
            row += 1
        yield pd.DataFrame(out, columns=["row", "doc_id", *COUNTS, "base_sha256", "seen"])


COUNTS = ["n_email", "n_ip", "n_card", "n_phone"]
FOUND = (
    "row long, doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    "seen array<struct<start:int,kind:int,end:int,pattern:long,value:long>>"
)


def _count_patterns(patterns: np.ndarray):
    """Task that counts how often each of the sorted ``patterns`` stands before a word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros(len(patterns), np.int64)
        for batch in batches:
            for text in batch["text"]:
                pairs = windows(_hashes(text or ""), _PATTERN_WORDS)[:-1].view(np.int64)
                at = np.minimum(np.searchsorted(patterns, pairs), len(patterns) - 1)
                times += np.bincount(at[patterns[at] == pairs], minlength=len(patterns))
        yield pd.DataFrame({"pattern": patterns, "times": times})

    return run


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _times(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of the ``patterns`` stands before a word: ``pattern, times``."""
    blocks, times = patterns.count() // PATTERN_BLOCK + 1, None
    for block in range(blocks):
        rows = patterns.filter(F.pmod("pattern", F.lit(blocks)) == block).toPandas()
        if len(rows):
            count = _count_patterns(np.sort(rows["pattern"].to_numpy(np.int64)))
            part = docs.select("text").mapInPandas(count, "pattern long, times long")
            times = part if times is None else times.union(part)
    return times.groupBy("pattern").agg(F.sum("times").alias("times"))


def _trusted(docs: DataFrame, found: DataFrame, folder: str) -> DataFrame | None:
    """``value`` of the unknown identifiers that the patterns before them give away.

    Identifiers found this way bring in further patterns, until no pattern is new.
    """
    spark = docs.sparkSession
    seen = found.select(F.explode("seen").alias("s")).select("s.pattern", "s.value", "s.kind")
    edges = seen.filter("pattern is not null").groupBy("pattern", "value").agg(
        F.min("kind").alias("kind"), F.count("*").alias("n")
    )
    edges = _stored(edges, f"{folder}/edges")
    is_known = F.col("kind") < UNKNOWN
    graph = trusted = times = None
    for generation in itertools.count():
        seeds = edges.withColumn("seed", is_known)
        if trusted is not None:
            seeds = edges.join(trusted.select("value", F.lit(True).alias("found")), "value", "left")
            seeds = seeds.withColumn("seed", is_known | F.col("found").isNotNull())
        useful = seeds.groupBy("pattern").agg(
            F.count_if("seed").alias("seeds"), F.count_if(~is_known).alias("unknown")
        )
        useful = useful.filter((F.col("seeds") >= LEAST_SEEDS) & (F.col("unknown") > 0)).select("pattern")
        if graph is not None:
            useful = useful.join(graph.select("pattern").distinct(), "pattern", "left_anti")
        useful = _stored(useful, f"{folder}/patterns={generation}")
        if useful.isEmpty():
            return None if trusted is None else trusted.select("value")
        if times is None:
            # Whatever can ever become a pattern is counted in the same pass over the texts.
            able = edges.groupBy("pattern").agg(F.count("*").alias("values"), F.count_if(~is_known).alias("unknown"))
            able = able.filter((F.col("values") >= LEAST_SEEDS) & (F.col("unknown") > 0)).select("pattern")
            times = _stored(_times(docs, _stored(able, f"{folder}/able")), f"{folder}/times")
        edges.join(useful, "pattern").join(times, "pattern").write.parquet(f"{folder}/graph/generation={generation}")
        graph = spark.read.parquet(f"{folder}/graph")
        known = F.when(is_known, 1.0)
        values = graph.groupBy("value").agg(F.max(F.coalesce(known, F.lit(0.0))).alias("trust"))
        if trusted is not None:
            before = trusted.withColumnRenamed("trust", "before")
            values = values.join(before, "value", "left").select("value", F.greatest("trust", "before").alias("trust"))
        for step in range(ROUNDS):
            # A pattern is as good as the share of what follows it that is trusted.
            scored = graph.join(values, "value").groupBy("pattern").agg(
                (F.sum(F.col("n") * F.col("trust")) / F.greatest(F.first("times"), F.sum("n"))).alias("worth")
            )
            trust = F.coalesce(known, F.when(F.col("worth") >= LEAST_TRUST, F.col("worth")), F.lit(0.0))
            values = graph.join(scored, "pattern").groupBy("value").agg(F.max(trust).alias("trust"))
            values = _stored(values, f"{folder}/values={generation}-{step}")
        unknown = graph.filter(~is_known).select("value").distinct()
        trusted = values.filter(F.col("trust") >= LEAST_TRUST).join(unknown, "value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text of ``docs (doc_id, text)``, one row per input row.

    Returns ``doc_id``, the number of spans of each known format (``n_email, n_ip,
    n_card, n_phone``), ``base_sha256`` (SHA-256 of those spans) and ``spans``: all spans, with
    secrets and the identifiers found by context, as ``kind:start:end`` in characters, joined by
    commas in order of start and then of kind. Spans of different kinds may overlap.
    A NULL text is an empty one.
    """
    folder = run_folder(docs.sparkSession, "personal_data")
    docs = docs.select(id_text("doc_id"), "text")
    found = _stored(docs.mapInPandas(_find, FOUND), f"{folder}/found")
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    base = F.transform(F.filter("seen", lambda s: s["kind"] < UNKNOWN), place)
    spans = found.withColumn("spans", base)
    trusted = _trusted(docs, found, folder)
    if trusted is not None:
        more = found.select("row", F.explode("seen").alias("s")).filter(F.col("s.kind") == UNKNOWN)
        more = more.select("row", F.col("s.value").alias("value"), place(F.col("s")).alias("span"))
        more = more.join(trusted, "value").groupBy("row").agg(F.collect_list("span").alias("more"))
        both = F.concat("spans", F.coalesce("more", F.slice("spans", 1, 0)))
        spans = spans.join(more, "row", "left").withColumn("spans", F.array_sort(both))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    written = F.transform("spans", lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
    return spans.select(F.col("doc_id").cast("long").alias("doc_id"), *COUNTS, "base_sha256", F.array_join(written, ",").alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, sf_dir, "documents"))
