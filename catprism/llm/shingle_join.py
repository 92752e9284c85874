"""Similarity join of documents on word shingles, exact for a given Jaccard similarity.

Two sets that are similar enough differ in at most H elements, where H follows from
their sizes. All possible elements are dealt into segments by a hash. With H + 1
segments, one segment of both sets must be equal, so equal segments are the keys
under which sets meet. A segment can count twice: if it is also listed with each one
of its elements left out, it still matches after one difference, and one segment
fewer is needed. Few large segments meet fewer strangers but cost more keys; for each
band of sizes the cheaper allocation is chosen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.llm.similar_sets import KEYS, SETS, SETS_PER_BUCKET, element_sum, key_rows, linked_components, parity_cells, passes, set_rows
from catprism.llm.text_kernels import Words, blocks, mix, normal, shingles, slices
from catprism.sources.tables import kept, release

CELL_LONGS = 16
#: Cost of comparing two fingerprints, in keys sent.
COMPARE_COST = 0.02


def size_bands(share: int, largest: int) -> list[int]:
    """First sizes of bands such that similar sets lie in one band or in two neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // share + 1)
    return [*starts, starts[-1] * 100 // share + 1]


@lru_cache(maxsize=1 << 12)
def allocation(most: int, size: int, population: int) -> tuple[int, int]:
    """Number of segments, and how many of them are also listed with one element left out.

    Their sum is above ``most``, the number of differences. The chance that two strangers
    agree in a segment is taken as the chance that it is empty in both.
    """

    def cost(doubled: int) -> float:
        segments = most + 1 - doubled
        filling = size / segments
        return segments + doubled * filling + COMPARE_COST * population * segments * math.exp(-2 * filling)

    doubled = min(range((most + 1) // 2 + 1), key=cost)
    return most + 1 - doubled, doubled


def segment_keys(elements: np.ndarray, sizes: np.ndarray, share: int, population: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each set, and the number of the set for each key."""
    starts = np.array(size_bands(share, int(sizes.max(initial=1))))
    band = np.searchsorted(starts, sizes, "right") - 1
    own = np.repeat(np.arange(len(sizes)), sizes)
    value, place = mix(elements + np.uint64(1)), mix(elements + np.uint64(2))
    keys, sets = [], []
    for lower in (0, 1):  # a set meets the sets of its own band and larger ones, and those of the band below
        level = band - lower
        most = np.where(level >= 0, (100 - share) * (starts[np.maximum(level, 0) + 1] - 1) // share, 0)
        plans = {int(x): allocation(int(most[i]), int(starts[x + 1]), population) if most[i] else (0, 0) for x, i in zip(*np.unique(level, return_index=True))}
        segments, doubled = (np.array([plans[int(x)][i] for x in level], np.int64) for i in (0, 1))
        first = np.concatenate(([0], np.cumsum(segments)))
        live = segments[own] > 0
        segment = (place[live] % segments[own[live]].astype(np.uint64)).astype(np.int64)
        at = first[own[live]] + segment
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, at, value[live])
        holder = np.repeat(np.arange(len(sizes)), segments)
        tag = mix((level[holder].astype(np.uint64) << np.uint64(32)) + (np.arange(first[-1]) - first[holder]).astype(np.uint64))
        less = segment < doubled[own[live]]
        keys += mix(sums + tag), mix(sums[at[less]] - value[live][less] + tag[at[less]])
        sets += holder, own[live][less]
    return np.concatenate(keys).view(np.int64), np.concatenate(sets)


def _shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All elements, and the size and identifier of each text's set."""
    found = shingles(Words(texts), width)
    sizes, elements = np.array([len(x) for x in found]), np.concatenate(found)
    return elements, sizes, element_sum(elements, sizes)


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, at = batch.column(0).to_numpy(), 0
            for texts in blocks(normal(x.as_py()) for x in batch.column(1)):
                elements, sizes, names = _shingle_sets(texts, width)
                yield set_rows(rows[at : at + len(texts)], np.zeros(len(texts), int), names, sizes, parity_cells(elements, sizes, CELL_LONGS))
                at += len(texts)

    return sets


def _keys(width: int, share: int, population: int, buckets: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for texts in blocks(normal(x.as_py()) for x in batch.column(1)):
                elements, sizes, names = _shingle_sets(texts, width)
                key, owner = segment_keys(elements, sizes, share, population)
                found.append((key, names[owner]))
            if found:
                yield from key_rows(*map(np.concatenate, zip(*found)), buckets)

    return keys


def _elements(width: int, filter_: Broadcast[np.ndarray]):
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            wanted = batch.filter(pa.array(passes(filter_.value, batch.column(0).to_numpy())))
            for texts in blocks(normal(x.as_py()) for x in wanted.column(1)):
                values, sizes, names = _shingle_sets(texts, width)
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                yield pa.record_batch({"id": pa.array(names), "elements": pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))})

    return elements


def document_components(docs: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles and component_id.

    A document is the set of its distinct shingles of ``width`` words in lower case (A-Z),
    or its whole sequence of words if it has fewer. Two documents are linked if they
    have ``share`` hundredths of all their shingles in common. component_id is the smallest
    doc_id that links lead to. A null or blank text has no shingle and no link. Rows that
    repeat an identifier take part one by one; a null identifier never names a component
    unless it has no other. Elements and sets are told apart by 64-bit hashes.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    population = rows.count()
    texts = rows.select("row", "text")
    table = kept(texts.mapInArrow(_sets(width), SETS), "shingle_sets")
    keys = texts.mapInArrow(_keys(width, share, population, population // SETS_PER_BUCKET + 1), KEYS)

    def elements(filter_: np.ndarray) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(filter_)
        return texts.mapInArrow(_elements(width, shared), "id long, elements array<long>")

    roots = linked_components(keys, table.where("size > 0"), elements, share)
    sets = table.groupBy("row").agg(F.first("id").alias("id"), F.first("size").cast("long").alias("n_shingles"))
    placed = rows.select("doc_id", "row").join(sets, "row").join(roots, "id", "left")
    placed = kept(placed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "id")).alias("root")), "placed")
    release(table)
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = placed.where("root is not null").join(smallest, "root")
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(
        placed.where("root is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
