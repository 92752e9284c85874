"""Array operations on many texts at once: word, shingle and byte-context hashes.

Texts are lower-cased (A-Z only) and split at white space (0x20, 0x09-0x0D), and
then handled in blocks of about a megabyte, so temporary arrays stay small however
long a batch is. Hashes have 64 bits and don't depend on the machine or the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting beats the hash table of ``np.unique``, which is slow for keys packed from parts."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class SpanHasher:
    """Hashes of any spans of one byte array, each in constant time, from running sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(SpanHasher._powers):
            size = max(len(data) + 1, 2 * BLOCK_BYTES)
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(SpanHasher, name, np.cumprod(steps))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * SpanHasher._powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * SpanHasher._inverses[starts])


def normal(text: bytes | None) -> bytes:
    """Words in lower case with one space between them; null counts as empty."""
    return b" ".join((text or b"").lower().split())


def blocks(texts: Iterable[bytes], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Groups texts to about ``size`` bytes; a longer text is a group of its own."""
    group, total = [], 0
    for text in texts:
        if group and total + len(text) > size:
            yield group
            group, total = [], 0
        group.append(text)
        total += len(text)
    if group:
        yield group


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, where each row needs many times its own size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Words:
    """Hashes of the words of normal texts; ``bounds`` has the first word of each text, and the end."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        ends = np.flatnonzero((self.data == 32) | (self.data == 10))
        starts = np.concatenate(([0], ends[:-1] + 1))
        real, last = starts < ends, self.data[ends] == 10
        self.bounds = np.concatenate(([0], np.cumsum(real)[last]))
        self.hashes = SpanHasher(self.data)(starts[real], ends[real])


def shingles(words: Words, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text; a shorter text is one shingle, an empty one none."""
    hashes, bounds = words.hashes, words.bounds
    count = max(0, len(hashes) - width + 1)
    joint = np.zeros(count, np.uint64)
    for i in range(width):
        joint = mix(joint + hashes[i : i + count] + np.uint64(i + 1))
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            out.append(distinct(joint[start : end - width + 1]))
        elif end > start:
            short = np.array([end - start], np.uint64)
            for at in range(start, end):
                short = mix(short + hashes[at])
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def counted(keys: Iterable[np.ndarray], weights: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their weights."""
    key, weight = np.concatenate([*keys]), np.concatenate([*weights])
    order = np.argsort(key, kind="stable")
    key, weight = key[order], weight[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, int)
    return key[first], np.add.reduceat(weight, first) if len(key) else weight
