"""Quality rules of documents as a short-circuit cascade.

Each rule rejects some documents. A sample tells what each rule costs and how many
documents it rejects; the rules then run in order of rejections per cost, and a
rejected document skips the rest. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import WORD_BYTES, byte_set, id_text, split_words, text_bytes, windows
from roomledger.sources.tables import read_table

#: Documents on which costs and rejections are estimated.
SAMPLE_DOCS = 500
REPEAT_WINDOW = 5

_SYMBOLS = byte_set(b"#*$%&|<>")
_FIRST_BYTES = np.array([b & 0xC0 != 0x80 for b in range(256)])
_LETTERS = re.compile(r"[^\W\d_]")


class Document:
    """A text with its words, computed once and shared by the rules."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""
        self.data = text_bytes(self.text)
        self.words = split_words(self.data)
        self.n_words = len(self.words.hashes)

    def word_chars(self) -> int:
        """Characters that belong to words."""
        return int((WORD_BYTES & _FIRST_BYTES)[self.data].sum())

    def n_symbols(self) -> int:
        return int(_SYMBOLS[self.data].sum())

    def lines(self) -> list[str]:
        """Lines with at least one word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]

    def n_dup_lines(self) -> int:
        """Lines that are equal to an earlier one."""
        lines = self.lines()
        return len(lines) - len(set(lines))

    def n_repeat_words(self, window: int = REPEAT_WINDOW) -> int:
        """Words inside windows of ``window`` words that the text has twice or more."""
        found = windows(self.words.hashes, window)
        _, which, times = np.unique(found, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1) if len(found) else found
        change = np.zeros(self.n_words + 1, np.int64)
        if len(starts):
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
        return int((np.cumsum(change) > 0).sum())


def fails_base(doc: Document, repeated: int) -> bool:
    """Too short, or more than a fifth of its words in repeated windows."""
    return doc.n_words < 10 or 100 * repeated > 20 * doc.n_words


def _too_many_symbols(doc: Document) -> bool:
    return doc.n_symbols() > 0.1 * doc.n_words


def _odd_word_length(doc: Document) -> bool:
    return not 2 <= doc.word_chars() / max(doc.n_words, 1) <= 15


def _repeated_lines(doc: Document) -> bool:
    """Lines seen before hold over three tenths of the characters."""
    lines = doc.lines()
    return sum(map(len, lines)) - sum(map(len, set(lines))) > 0.3 * len(doc.text)


def _few_letters(doc: Document) -> bool:
    """Under three fifths of the words have a letter."""
    lettered = sum(1 for w in doc.text.split() if _LETTERS.search(w))
    return lettered < 0.6 * doc.n_words


def _shouting(doc: Document) -> bool:
    """Over three tenths of the letters are capitals."""
    letters = _LETTERS.findall(doc.text)
    return sum(map(str.isupper, letters)) > 0.3 * len(letters)


def _one_word(doc: Document) -> bool:
    """A single word makes up a fifth of a text of 50 words or more."""
    if doc.n_words < 50:
        return False
    return int(np.unique(doc.words.hashes, return_counts=True)[1].max()) > 0.2 * doc.n_words


def _stuttering(doc: Document) -> bool:
    """Over three tenths of the words repeat the word before them."""
    words = doc.words.hashes
    return int((words[1:] == words[:-1]).sum()) > 0.3 * doc.n_words


RULES: dict[str, Callable[[Document], bool]] = {
    "symbols": _too_many_symbols,
    "word_length": _odd_word_length,
    "repeated_lines": _repeated_lines,
    "few_letters": _few_letters,
    "shouting": _shouting,
    "one_word": _one_word,
    "stuttering": _stuttering,
}


@dataclass
class RuleStats:
    """What the sample says about a rule."""

    name: str
    seconds: float
    rejected: float


def _try_rules(rules: dict[str, Callable[[Document], bool]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs = [Document(t) for t in batch["text"]]
            docs = [d for d in docs if not fails_base(d, d.n_repeat_words())]
            rows = []
            for name, rule in rules.items():
                begun = time.perf_counter()
                rejected = sum(rule(d) for d in docs)
                rows.append((name, len(docs), time.perf_counter() - begun, rejected))
            yield pd.DataFrame(rows, columns=["name", "docs", "seconds", "rejected"])

    return run


def measure(docs: DataFrame, rules: dict[str, Callable[[Document], bool]], sample_docs: int = SAMPLE_DOCS) -> list[RuleStats]:
    """Mean seconds and share of rejections of each rule over about ``sample_docs`` random rows of ``docs (text)``.

    Only rows that reach the rules count, so those too short or too repetitive do not. The rules are
    tried where the rows lie; their sums alone are fetched. Without such rows there are no figures.
    """
    share = min(1.0, sample_docs / max(docs.count(), 1))
    tried = docs.select("text").sample(share, seed=1).mapInPandas(
        _try_rules(rules), "name string, docs long, seconds double, rejected long")
    sums = tried.groupBy("name").agg(F.sum("docs").alias("docs"), F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    return [RuleStats(r["name"], r["seconds"] / r["docs"], r["rejected"] / r["docs"]) for r in sums.filter("docs > 0").collect()]


def order_rules(stats: list[RuleStats]) -> list[str]:
    """Rule names by rejections per second, the best first."""
    return [s.name for s in sorted(stats, key=lambda s: (-s.rejected / max(s.seconds, 1e-9), s.seconds))]


def _judge(rules: list[Callable[[Document], bool]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc = Document(text)
                repeated = doc.n_repeat_words()
                failed = fails_base(doc, repeated)
                kept = not failed and not any(rule(doc) for rule in rules)
                rows.append(
                    (doc_id, doc.n_words, doc.word_chars(), doc.n_symbols(), doc.n_dup_lines(), repeated, failed, kept)
                )
            yield pd.DataFrame(rows, columns=COLUMNS)

    return run


COLUMNS = [
    "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
]


def judge_documents(docs: DataFrame, rules: dict[str, Callable[[Document], bool]] = RULES,
                    sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Word and line statistics of each document, and whether the rules keep it.

    ``docs`` needs ``doc_id`` and ``text``. The order of the rules comes from a random
    sample of about ``sample_docs`` documents. A NULL text is an empty one and is rejected as
    too short. One row is returned per input row.
    """
    docs = docs.select(id_text("doc_id"), "text")
    order = order_rules(measure(docs, rules, sample_docs)) or list(rules)
    ordered = [rules[name] for name in order]
    schema = "doc_id string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return docs.mapInPandas(_judge(ordered), schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_documents(read_table(spark, sf_dir, "documents"))
