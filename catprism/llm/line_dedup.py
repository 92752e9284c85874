"""Removes lines that nearly repeat another line anywhere in a corpus.

A line is the set of its shingles of five characters. One hash per shingle fills the bins
of a MinHash signature, and bins that stay empty borrow from others, each in an order of its
own. Lines that agree in all bins of a band meet, and pairs that meet are verified on their
actual shingles. Lines linked this way, directly or through others, form a group, and the
first line of each group stays.

With 20 bands of 5 bins, a pair with 80 % of its shingles in common meets with a
probability above 0.999.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.llm.components import connected_components
from catprism.llm.similar_sets import KEYS, SETS_PER_BUCKET, centered_pairs, joined_components, key_groups, key_rows, parity_cells, passes, possible_pairs, row_filter, separate_pairs
from catprism.llm.text_kernels import blocks, distinct, mix, slices
from catprism.sources.tables import kept, release

WIDTH, BANDS, BINS_PER_BAND = 5, 20, 5
CELL_LONGS = 8
LINES_PER_DOCUMENT = 8  # only scales the number of buckets
VALUE_BITS = 44
SIGNED_BYTES = 1 << 16  # of lines signed at once: their arrays fit a core's cache
BINS = BANDS * BINS_PER_BAND
EMPTY = np.uint32(0xFFFFFFFF)
_LENDERS = (mix(np.arange(1, 32 * BINS + 1, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(32, BINS)  # bins that an empty bin asks in turn
_ODD = mix(np.arange(1001, 1003, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every character shingle of normal, non-empty lines, repeated ones too, and their number for each line."""
    gap = "\n" * WIDTH  # fills up the shingle of a short line
    text = b"\n\n\n\n\n".join(lines).decode("utf-8", "replace") + gap
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(chars == 10)[::WIDTH]
    starts = np.concatenate(([0], ends[:-1] + WIDTH))
    a, b, c, d, e = (chars[i : len(chars) - WIDTH + 1 + i] for i in range(WIDTH))
    hashes = mix((a | b << np.uint64(21) | c << np.uint64(42)) * _ODD[0] + (d | e << np.uint64(21)) * _ODD[1])
    counts = np.maximum(ends - starts - WIDTH + 1, 1)
    edges = np.zeros(len(hashes) + 1, np.int8)
    edges[starts] = 1
    edges[starts + counts] = -1
    return hashes[np.cumsum(edges[:-1], dtype=np.int8).view(bool)], counts


def line_shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line below the number of the line, in order, and their number for each line."""
    hashes, counts = shingle_hashes(lines)
    found = distinct(np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(VALUE_BITS), counts) | hashes >> np.uint64(64 - VALUE_BITS))
    return found, np.bincount((found >> np.uint64(VALUE_BITS)).astype(np.int64), minlength=len(lines))


def band_keys(lines: list[bytes]) -> np.ndarray:
    """One row of band keys for each line."""
    hashes, counts = shingle_hashes(lines)
    signature = np.full(len(lines) * BINS, EMPTY)
    place = np.repeat(np.arange(len(lines), dtype=np.uint64) * np.uint64(BINS), counts) + ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(BINS) >> np.uint64(32))
    np.minimum.at(signature, place.view(np.int64), (hashes >> np.uint64(32)).astype(np.uint32))
    filled = signature.copy()
    empty = np.flatnonzero(signature == EMPTY)
    for lenders in _LENDERS:
        bins = empty % BINS
        filled[empty] = signature[empty - bins + lenders[bins]]
        empty = empty[filled[empty] == EMPTY]
    filled[empty] = signature.reshape(-1, BINS).min(1)[empty // BINS]  # lines of very few shingles
    filled, keys = filled.reshape(-1, BANDS, BINS_PER_BAND), np.zeros((len(lines), BANDS), np.uint64)
    for i in range(BINS_PER_BAND):
        keys = keys * _ODD[0] + filled[:, :, i]
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similar(first: list[bytes], second: list[bytes], share: int) -> np.ndarray:
    """Whether the lines at the same place of both lists have ``share`` hundredths of all their shingles in common."""
    (a, sizes_a), (b, sizes_b) = line_shingles(first), line_shingles(second)
    both = np.sort(np.concatenate((a, b)), kind="stable")
    common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(VALUE_BITS)).astype(np.int64), minlength=len(first))
    return common * 100 >= (sizes_a + sizes_b - common) * share


def _lines(text: pa.Scalar) -> Iterator[tuple[int, int, bytes]]:
    """Place, identifier and content of every line with a word: lower case (A-Z) with single spaces."""
    for place, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
        if line := b" ".join(line.split()):
            yield place, int.from_bytes(blake2b(line, digest_size=8).digest(), "little", signed=True), line


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [(i, place, name) for i, text in enumerate(batch.column("text")) for place, name, _ in _lines(text)]
        at, places, names = (np.array(x, np.int64) for x in (zip(*found) if found else ((), (), ())))
        rows = batch.select(["row", "doc_id"]).take(pa.array(at))
        yield pa.record_batch([*rows.columns, pa.array(places.astype(np.int32)), pa.array(names)], ["row", "doc_id", "line_no", "id"])


def _keys(buckets: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = {name: line for text in batch.column("text") for _, name, line in _lines(text)}
            if lines:
                found = np.concatenate([band_keys(block) for block in blocks(lines.values(), SIGNED_BYTES)])
                yield from key_rows(found.reshape(-1), np.repeat(np.fromiter(lines, np.int64, len(lines)), BANDS), buckets)

    return keys


def _contents(filter_: Broadcast[np.ndarray]):
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = {name: line for text in batch.column("text") for _, name, line in _lines(text)}
            found = pa.record_batch({"id": pa.array(lines, pa.int64()), "line": pa.array(lines.values(), pa.binary())})
            yield found.filter(pa.array(passes(filter_.value, found["id"].to_numpy())))

    return contents


def _links(share: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = 0
            for first in blocks((x.as_py() for x in batch.column("x")), SIGNED_BYTES):
                part = batch.slice(at, len(first))
                yield part.select(["a", "b"]).filter(pa.array(similar(first, part.column("y").to_pylist(), share)))
                at += len(first)

    return links


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        at = 0
        for lines in blocks((x.as_py() for x in batch.column("line")), SIGNED_BYTES):
            found, sizes = line_shingles(lines)
            cells = parity_cells(found & np.uint64((1 << VALUE_BITS) - 1), sizes, CELL_LONGS)
            part = batch.slice(at, len(lines))
            yield pa.record_batch([*part.columns, pa.array(sizes, pa.int32()), cells], ["id", "line", "size", "cells"])
            at += len(lines)


def _named(filter_: Broadcast[np.ndarray]):
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(filter_.value, batch.column("id").to_numpy())))

    return named


def _linked_lines(texts: DataFrame, buckets: int, share: int) -> DataFrame:
    """id and root of every line that is linked with a different one."""
    share_filter = lambda ids: texts.sparkSession.sparkContext.broadcast(row_filter(ids.withColumnRenamed("id", "row")))
    members = key_groups(texts.mapInArrow(_keys(buckets), KEYS))
    used = members.select("id").distinct()
    lines = texts.mapInArrow(_contents(share_filter(used)), "id long, line binary").join(used, "id", "left_semi").dropDuplicates(["id"])
    lines = kept(lines.mapInArrow(_fingerprints, "id long, line binary, size int, cells array<long>"), "grouped_lines")
    sets = lines.drop("line")

    def verified(pairs: DataFrame) -> DataFrame:
        needed = share_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        own = lines.select("id", "line").mapInArrow(_named(needed), "id long, line binary")
        first, second = (own.select(F.col("id").alias(a), F.col("line").alias(x)) for a, x in ("ax", "by"))
        links = kept(pairs.join(first, "a").join(second, "b").mapInArrow(_links(share), "a long, b long"), "links")
        release(pairs)
        return links

    roots = connected_components(verified(possible_pairs(centered_pairs(members), sets, share)))
    links = verified(separate_pairs(members, roots, sets, share))
    release(members, lines)
    return joined_components(roots, links)


def line_groups(docs: DataFrame, share: int = 80) -> DataFrame:
    """One row per line that isn't blank: row (a hash of doc_id and text), doc_id, line_no (from 0), first_doc_id, first_line_no, group_size and kept.

    Lines are compared in lower case (A-Z) with single spaces. Two lines are linked if they
    have ``share`` hundredths of all their shingles in common; a line of fewer than five
    characters is one shingle. The line with the smallest (doc_id, line_no) of a group is
    kept, a null doc_id before all others; rows that repeat it with the same text keep it too.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    buckets = docs.count() * LINES_PER_DOCUMENT // SETS_PER_BUCKET + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = texts.mapInArrow(_places, f"row long, doc_id {kind}, line_no int, id long").distinct()
    roots = _linked_lines(texts.select("text"), buckets, share)
    lines = places.join(roots, "id", "left").select("row", "doc_id", "line_no", F.coalesce("root", "id").alias("root"))
    lines = kept(lines, "lines")
    first = lines.groupBy("root").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("group_size"))
    return lines.join(first, "root").select(
        "row", "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"), "group_size",
        (F.struct("doc_id", "line_no") == F.col("first")).alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, share: int = 80) -> DataFrame:
    """The documents without the lines that ``line_groups`` doesn't keep.

    Blank lines stay. A document that had words and has none left is a copy throughout and
    is dropped; null and blank texts stay as they are. All columns are kept.
    """
    dropped = line_groups(docs, share).where("not kept").groupBy("row").agg(F.collect_set("line_no").alias("_dropped")).withColumnRenamed("row", "_row")

    @F.arrow_udf("string")
    def remaining(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            out = []
            for text, gone in zip(texts, places):
                if gone.is_valid:
                    gone = set(gone.as_py())
                    out.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone))
                else:
                    out.append(text.as_py())
            yield pa.array(out, pa.string())

    joined = docs.withColumn("_row", F.xxhash64("doc_id", F.col("text").cast("binary"))).join(dropped, "_row", "left")
    left = joined.withColumn("text", remaining("text", "_dropped")).where(F.col("_dropped").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*docs.columns)
