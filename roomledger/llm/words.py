"""Words of a text as arrays: one 64-bit hash per word, computed on the UTF-8 bytes.

Texts of any length are split in a few array passes, so the cost follows the
number of bytes. Two different words, or two different windows of words, share
a hash with probability 2^-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates words: space, and tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"

#: Bytes of a text split together, which bounds the arrays of a task.
PIECE = 1_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {"table": np.ones(1, np.uint64)}


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table over the 256 byte values, true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WORD_BYTES = ~byte_set(SPACES)
# Letters, digits and every byte of a non-ASCII character: words without punctuation.
ALNUM_BYTES = byte_set(
    bytes(b for b in range(256) if b >= 128 or chr(b).isascii() and chr(b).isalnum())
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base, as many as the longest word needs."""
    if len(_POWERS["table"]) < n:
        base = np.full(max(n, 64) * 2, _GOLDEN, np.uint64)
        base[0] = 1
        _POWERS["table"] = np.multiply.accumulate(base)
    return _POWERS["table"]


class Words(NamedTuple):
    """Word hashes with the byte offsets at which each word starts and ends."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; none for a missing one."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def _cuts(data: np.ndarray, word_bytes: np.ndarray) -> list[int]:
    """Ends of pieces of about ``PIECE`` bytes that part no word."""
    cuts = []
    while (at := (cuts[-1] if cuts else 0) + PIECE) < len(data):
        # A word longer than a piece stays whole.
        while at < len(data) and word_bytes[data[at : at + PIECE]].all():
            at += PIECE
        cuts.append(min(len(data), at + int(np.argmin(word_bytes[data[at : at + PIECE]])) if at < len(data) else at))
    return [c for c in cuts if c < len(data)] + [len(data)]


def split_words(data: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Maximal runs of ``word_bytes`` in the text, in order; a long text is split piece by piece."""
    if len(data) <= PIECE:
        return _split_piece(data, word_bytes)
    parts, start = [], 0
    for end in _cuts(data, word_bytes):
        found = _split_piece(data[start:end], word_bytes)
        parts.append((found.hashes, found.starts + start, found.ends + start))
        start = end
    return Words(*(np.concatenate(p) for p in zip(*parts)))


def _split_piece(data: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends)
    lengths = ends - starts
    letters = data[inside[1:-1].astype(bool)]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    codes = _BYTE_CODES[letters] * _powers(int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(codes, first)), starts, ends)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per window of ``n`` consecutive words; none when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count]
    for k in range(1, n):
        out = mix(out * _GOLDEN + hashes[k : k + count])
    return out


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles of the text with A-Z lower-cased.

    A text with fewer than ``n`` words has its whole word sequence as its only
    shingle; one without words has none.
    """
    hashes = split_words(lower_ascii(text_bytes(text))).hashes
    if not len(hashes):
        return hashes
    return np.unique(windows(hashes, min(n, len(hashes))) + np.uint64(min(n, len(hashes))))


def id_text(name: str) -> Column:
    """A whole-number id as text, to pass through pandas: it would round long ids that stand beside a NULL."""
    return F.col(name).cast("long").cast("string").alias(name)
