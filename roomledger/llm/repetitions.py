"""Periodic runs of words: stretches in which a text says the same thing over and over.

A suffix automaton of the text holds every sequence of words that occurs in it, each
state those with the same ends; its links lead from a sequence to its shorter suffixes.
The text is then read once more. Each word colours the link path of the prefix it ends
with its own place, so every path falls into segments whose sequences last occurred at
one place. Where that place is no further back than the sequences are long, two equal
neighbours, a square, end at the word. The squares of one period at successive words
make up a run. A link-cut tree keeps the segments, so a word costs about as many steps
as its place has digits, however often its path was coloured before.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.words import id_text, windows

#: Words of the shortest run.
LEAST_LENGTH = 12
#: Times that a text is searched for stretches which repeat within themselves.
NARROWINGS = 4


class Run(NamedTuple):
    """``length`` words from number ``start`` on, each equal to the one ``period`` words before."""

    start: int
    length: int
    period: int


class SuffixAutomaton:
    """States of a word sequence's substrings; state 1 holds the empty one, 0 stands for none.

    ``length`` is the longest sequence of a state, ``link`` the state of its longest suffix
    that also ends elsewhere, and ``prefixes`` the state of every prefix. Most states lead on
    by one word only, so that step lies in arrays and just the others in dictionaries.
    """

    def __init__(self, words: list[int]) -> None:
        self.length, self.link = array("i", [0, 0]), array("i", [0, 0])
        self.prefixes = array("i")
        self._word, self._next = array("i", [-1, -1]), array("i", [0, 0])
        self._more: dict[int, dict[int, int]] = {}
        for word in words:
            self._append(word)

    def _state(self, length: int, link: int, word: int = -1, to: int = 0) -> int:
        self.length.append(length)
        self.link.append(link)
        self._word.append(word)
        self._next.append(to)
        return len(self.length) - 1

    def _append(self, word: int) -> None:
        first, to, more, link, length = self._word, self._next, self._more, self.link, self.length
        at = self.prefixes[-1] if self.prefixes else 1
        new = self._state(length[at] + 1, 1)
        self.prefixes.append(new)
        found = 0
        while at:
            if first[at] == word:
                found = to[at]
                break
            if first[at] < 0:
                first[at], to[at] = word, new
            else:
                found = more.setdefault(at, {}).setdefault(word, new)
                if found != new:
                    break
                found = 0
            at = link[at]
        if not found:
            return
        if length[found] == length[at] + 1:
            link[new] = found
            return
        # The shorter sequences of ``found`` now end at this word too, and get a state of their own.
        split = self._state(length[at] + 1, link[found], first[found], to[found])
        if found in more:
            more[split] = more[found].copy()
        link[found] = link[new] = split
        while at:
            if first[at] == word:
                if to[at] != found:
                    break
                to[at] = split
            elif at in more and more[at].get(word) == found:
                more[at][word] = split
            else:
                break
            at = link[at]


class LastEnds:
    """Link-cut tree over the links: for every state, the place at which it last ended.

    The states that one access coloured last form a path, kept as a splay tree in order of
    depth. Its root carries the place.
    """

    def __init__(self, link: array) -> None:
        self.up = array("i", link)
        self.left, self.right = array("i", bytes(4 * len(link))), array("i", bytes(4 * len(link)))
        self.place = array("i", [-1]) * len(link)

    def _lift(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, left, right, place = self.up, self.left, self.right, self.place
        while True:
            p = up[x]
            if not p or left[p] != x and right[p] != x:
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            # Two steps at once halve the depth of everything on the way.
            turns = ((p, x), (g, x)) if inner and (left[g] == p) != (left[p] == x) else ((g, p), (p, x)) if inner else ((p, x),)
            for old, node in turns:
                above = up[old]
                if left[old] == node:
                    moved = left[old] = right[node]
                    right[node] = old
                else:
                    moved = right[old] = left[node]
                    left[node] = old
                if moved:
                    up[moved] = old
                up[old], up[node] = node, above
                if above and left[above] == old:
                    left[above] = node
                elif above and right[above] == old:
                    right[above] = node
                else:
                    place[node] = place[old]

    def access(self, state: int, place: int) -> Iterator[tuple[int, int, int]]:
        """Colour the path from ``state`` to the root with ``place``.

        Yields the segments it had before, the longest sequences first: the deepest state,
        the state above the segment, and the place at which its sequences last ended.
        """
        up, right, places = self.up, self.right, self.place
        below, x = 0, state
        while x:
            self._lift(x)
            if right[x]:
                places[right[x]] = places[x]
            right[x] = below
            if places[x] >= 0:
                yield x, up[x], places[x]
            below, x = x, up[x]
        places[below] = place


def runs_of(words: list[int], least_length: int = LEAST_LENGTH) -> list[Run]:
    """Runs of at least ``least_length`` words and two periods, by start, then period."""
    automaton = SuffixAutomaton(words)
    length, ends = automaton.length, LastEnds(automaton.link)
    found: list[Run] = []
    growing: dict[int, tuple[int, int]] = {}

    def close(period: int) -> None:
        start, end = growing[period]
        if end + 1 - start >= max(least_length, 2 * period):
            found.append(Run(start, end + 1 - start, period))

    for end, state in enumerate(automaton.prefixes):
        for deepest, above, last in ends.access(state, end):
            period = end - last
            # A segment's sequences are longer than those of the state above it.
            if length[above] < period <= length[deepest]:
                if period in growing and growing[period][1] == end - 1:
                    growing[period] = growing[period][0], end
                else:
                    if period in growing:
                        close(period)
                    growing[period] = last - length[deepest] + 1, end
    for period in growing:
        close(period)
    return sorted(found, key=lambda run: (run.start, run.period))


def repeating_stretches(words: np.ndarray, least_length: int = LEAST_LENGTH) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` that hold all runs, each run whole in one of them.

    Every word of a run stands in a window of half the shortest run that occurs in the run
    twice. So words in no such window part the text, and each part is looked at again alone.
    """
    window = max(1, least_length // 2)
    parts = [(0, len(words))]
    for _ in range(NARROWINGS):
        kept = []
        for start, end in parts:
            seen = windows(words[start:end], window)
            ordered = np.sort(seen)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if not len(twice):
                continue
            steps = np.zeros(end - start + 2, np.int64)
            at = np.flatnonzero(np.isin(seen, twice))
            steps[at + 1] += 1
            steps[at + window + 1] -= 1
            edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0))
            edges = np.append(edges, end - start) if len(edges) % 2 else edges
            kept += [(start + int(a), start + int(b)) for a, b in edges.reshape(-1, 2) if b - a >= least_length]
        if kept == parts:
            break
        parts = kept
    return parts


def text_runs(words: list[bytes], least_length: int = LEAST_LENGTH) -> list[Run]:
    """Runs of a text given as its words."""
    codes: dict[bytes, int] = {}
    numbers = [codes.setdefault(w, len(codes)) for w in words]
    found = []
    for start, end in repeating_stretches(np.array(numbers, np.uint64), least_length):
        found += [Run(start + r.start, r.length, r.period) for r in runs_of(numbers[start:end], least_length)]
    return sorted(found, key=lambda run: (run.start, run.period))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without what repeats: of each run only its first period stays."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        steps[run.start + run.period] += 1
        steps[run.start + run.length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]


def _row(text: str | None, least_length: int, with_text: bool) -> tuple:
    # Splitting bytes parts words at ASCII whitespace only.
    words = (text or "").encode("utf-8", "surrogatepass").split()
    runs = text_runs(words, least_length)
    longest = max(runs, key=lambda r: (r.length, -r.start, -r.period), default=None)
    collapsed = b" ".join(collapse(words, runs))
    listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
    row = (
        len(runs),
        *(longest or (None, None, None)),
        1000 * longest.length // longest.period if longest else None,
        hashlib.sha256(listed.encode()).hexdigest(),
        hashlib.sha256(collapsed).hexdigest(),
    )
    return (*row, collapsed.decode("utf-8", "replace")) if with_text else row


FIELDS = {
    "n_runs": "long", "start": "long", "length": "long", "period": "long", "exponent_milli": "long",
    "runs_sha256": "string", "collapsed_sha256": "string",
}


def _search(least_length: int, with_text: bool):
    names = [*FIELDS, *(["collapsed"] if with_text else [])]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([_row(t, least_length, with_text) for t in batch["text"]], columns=names)
            for name in ("start", "length", "period", "exponent_milli"):
                found[name] = found[name].astype("Int64")
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    return run


def find_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, with_text: bool = False) -> DataFrame:
    """Periodic runs of every text, one row per row of ``docs (doc_id, text)``.

    A run is a stretch of words with smallest period q, at least ``least_length`` words and
    2q words long, that no neighbouring word continues. Returns ``doc_id, n_runs``; of the
    longest run (the first of equals) ``start, length, period`` and ``exponent_milli``
    (thousandths of a period in it), NULL without a run; ``runs_sha256`` of all runs, one
    line ``start,length,period`` each; and ``collapsed_sha256`` of the text in which every run
    is cut to its first period, its words joined by one space. ``with_text`` adds that text as
    ``collapsed``. NULL and empty texts have no runs; repeated rows give repeated results;
    other columns are ignored. Memory grows with the longest stretch of repeated words, by
    some 100 bytes a word.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    schema = f"doc_id string, {schema}" + (", collapsed string" if with_text else "")
    found = docs.select(id_text("doc_id"), "text").mapInPandas(_search(least_length, with_text), schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
