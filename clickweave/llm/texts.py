"""Shared handling of text columns inside Arrow batches.

Spark hands Python tasks Arrow batches of up to 10,000 rows.  The helpers here
walk a batch in pieces of bounded size, so memory follows the piece (or the
longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18  # hashing a piece takes many times its size, and a Python process keeps much of that memory


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def strings(column: pa.Array) -> list[str]:
    """The texts of a column; null counts as empty."""
    return [x or "" for x in column.to_pylist()]


@lru_cache(maxsize=4)
def _byte_classes(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per byte value: its lower-case form (A-Z only), and whether it belongs to a word."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    word = np.ones(256, dtype=bool)
    word[list(separators)] = False
    return lower, word


SPACES = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = []


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for n positions at least."""
    if not _powers or len(_powers[0]) < n:
        size = max(2 * PIECE_BYTES, 1 << (n - 1).bit_length())
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                      for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass(frozen=True)
class Words:
    """The words of several texts: 64-bit hashes in text order, and where each lies.

    Text ``i`` owns the words ``first[i]`` to ``first[i + 1]``; ``start`` and
    ``stop`` are byte positions in ``data``, in which text ``i`` begins at
    ``begin[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    data: np.ndarray
    begin: np.ndarray


def hash_words(texts: list[str], separators: bytes = SPACES) -> Words:
    """Hash every word of every text after lower-casing A-Z.

    Words are runs of bytes outside ``separators``; as separators are ASCII,
    bytes and characters split alike.
    """
    encoded = [x.encode() for x in texts]
    ends = np.cumsum([len(x) + 1 for x in encoded], dtype=np.int64)
    lower, word = _byte_classes(separators)
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)
    edges = np.diff(word[data].astype(np.int8))
    start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = run_hashes(lower[data[1:]].astype(np.uint64) + np.uint64(1), start, stop)
    first = np.concatenate([[0], np.searchsorted(start, ends)]).astype(np.int64)
    return Words(hashes, first, start, stop, data[1:], np.concatenate([[0], ends]))


def run_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash the runs ``values[start:stop]``: equal runs get equal 64-bit values wherever they lie."""
    up, down = _powers_to(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
