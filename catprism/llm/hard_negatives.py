"""Mines hard negatives: for an anchor and a similar row of its class, rows of other classes that are nearly as similar.

Similarity is the inner product of vectors rounded to whole numbers, so it is exact and ties
are real. Rows are stored in chunks of similar direction. A chunk knows the least and the
greatest angle of its rows to a few reference directions. By the triangle inequality on the
sphere these give an interval for the angle between an anchor and any row of the chunk, and
with the lengths an interval for the score. Only chunks whose interval meets what an anchor
still looks for are scored.

Anchors are handled in blocks of a bounded size, each of which is sent to all tasks. What a
task finds for an anchor is a few rows, however many rows it has read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catprism.sources.tables import job_dir
from catprism.sources.tables import kept

#: Vectors are multiplied by this before they are rounded down.
SCALE = 256
#: Rounded vectors from this length on take no part: a hundred times a score must fit into 64 bits.
LONGEST = 2.0**28
REFERENCES, SAMPLE = 16, 2048
CHUNK = 1024
ANCHOR_BYTES = 16_000_000  # of the vectors of a block
CELLS = 1 << 20  # scores worked out at a time
#: Angles are trusted to this many radians, far more than rounding takes.
SLACK = 1e-6
NONE = -(1 << 62)

CHUNKS = "ids binary, labels binary, vectors binary, near array<double>, far array<double>, shortest double, longest double"
FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _rounded(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of whole numbers for each vector, filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy())
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference of length 1; a right angle for a vector without length."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(_lengths(vectors), 1e-9)[:, None], -1, 1))


def choose_references(vectors: np.ndarray) -> np.ndarray:
    """Up to ``REFERENCES`` directions of the sample, each as far as possible from those before it."""
    units = vectors[_lengths(vectors) > 0]
    units = units / _lengths(units)[:, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def _places(references: np.ndarray):
    """Adds the nearest reference and the angle to it; leaves out vectors that are too long."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rounded(batch.column("vector"), references.shape[1])
            batch = batch.filter(pa.array(use := _lengths(vectors) < LONGEST))
            found = angles(vectors[use], references)
            yield pa.record_batch(
                {name: batch.column(name) for name in ("id", "label")}
                | {"vector": pa.array([x.astype(np.int32).tobytes() for x in vectors[use]], pa.binary())}
                | {"anchor": batch.column("anchor"), "cell": pa.array(found.argmin(1), pa.int32()), "angle": pa.array(found.min(1, initial=9.0))}
            )

    return places


def _chunks(references: np.ndarray):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                order = np.argsort(part.column("id").to_numpy())  # so that the first of equal scores has the smallest identifier
                vectors = np.frombuffer(b"".join(x.as_py() for x in part.column("vector")), np.int32).reshape(len(part), -1)[order]
                found, lengths = angles(vectors.astype(float), references), _lengths(vectors.astype(float))
                columns = [part.column(name).to_numpy()[order].tobytes() for name in ("id", "label")] + [vectors.tobytes()]
                yield pa.record_batch(
                    {name: pa.array([x]) for name, x in zip(("ids", "labels", "vectors"), columns)}
                    | {"near": pa.array([found.min(0)]), "far": pa.array([found.max(0)])}
                    | {"shortest": pa.array([lengths.min()]), "longest": pa.array([lengths.max()])}
                )

    return chunks


class _Best:
    """The best scores of each anchor so far, ties by the smaller identifier."""

    def __init__(self, anchors: int, count: int):
        self.scores, self.ids = np.full((anchors, count), NONE), np.zeros((anchors, count), np.int64)

    def merge(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in scores of all rows of a chunk; ``scores`` is used up."""
        count, every = self.scores.shape[1], np.arange(len(rows))
        both = [[self.scores[rows]], [self.ids[rows]]]
        for _ in range(min(count, len(ids))):
            at = scores.argmax(1)
            both[0].append(scores[every, at][:, None])
            both[1].append(ids[at][:, None])
            scores[every, at] = NONE
        found, names = (np.concatenate(x, 1) for x in both)
        order = np.lexsort((names, -found), 1)[:, :count]
        self.scores[rows], self.ids[rows] = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)


class Anchors:
    """A block of anchors and what they look for."""

    def __init__(self, rows: pa.Table, references: np.ndarray):
        self.ids, self.labels = (rows[name].to_numpy() for name in ("id", "label"))
        self.vectors = np.frombuffer(b"".join(x.as_py() for x in rows["vector"]), np.int32).reshape(-1, references.shape[1])
        self.lengths = _lengths(self.vectors.astype(float))
        self.angles = angles(self.vectors.astype(float), references)

    def interval(self, near: np.ndarray, far: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each anchor can have with a row of a chunk."""
        least = np.maximum(self.angles - far, near - self.angles).max(1) - SLACK
        most = np.minimum(self.angles + far, 2 * math.pi - self.angles - near).min(1) + SLACK
        high, low = np.cos(np.clip(least, 0, math.pi)), np.cos(np.clip(most, 0, math.pi))
        high = high * self.lengths * np.where(high > 0, longest, shortest)
        low = low * self.lengths * np.where(low > 0, shortest, longest)
        return low - 1 - 1e-9 * abs(low), high + 1 + 1e-9 * abs(high)

    def scores(self, rows: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
        own = self.vectors[rows]
        if self.lengths[rows].max(initial=0) * longest < 2.0**52:  # sums are exact in floating point
            return (own.astype(float) @ vectors.T.astype(float)).astype(np.int64)
        return own.astype(np.int64) @ vectors.T.astype(np.int64)


def _read(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in chunks:
        for row in batch.to_pylist():
            ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
            yield ids, labels, np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1), (np.array(row["near"]), np.array(row["far"]), row["shortest"], row["longest"])


def _parts(wanted: np.ndarray, width: int) -> Iterator[np.ndarray]:
    rows = np.flatnonzero(wanted)
    step = max(1, CELLS // width)
    return (rows[i : i + step] for i in range(0, len(rows), step))


def _positives(shared, count: int):
    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = _Best(len(anchors.ids), count)
        for ids, labels, vectors, bounds in _read(batches):
            _, high = anchors.interval(*bounds)
            wanted = (high >= best.scores[:, -1]) & np.isin(anchors.labels, labels)
            for rows in _parts(wanted, len(ids)):
                scores = anchors.scores(rows, vectors, bounds[3])
                scores[(anchors.labels[rows, None] != labels) | (anchors.ids[rows, None] == ids)] = NONE
                best.merge(rows, scores, ids)
        row, place = np.nonzero(best.scores > NONE)
        yield pa.record_batch({"anchor": pa.array(row, pa.int64()), "id": pa.array(best.ids[row, place]), "score": pa.array(best.scores[row, place])})

    return positives


def _negatives(shared, count: int, window: tuple[int, int]):
    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, positives = shared.value
        least, most = -(-window[0] * positives.scores // 100), window[1] * positives.scores // 100
        open_ = (positives.scores > NONE) & (least <= most)
        best = [_Best(len(anchors.ids), count) for _ in range(open_.shape[1])]
        for ids, labels, vectors, bounds in _read(batches):
            low, high = anchors.interval(*bounds)
            wanted = [open_[:, j] & (high >= np.maximum(least[:, j], best[j].scores[:, -1])) & (low <= most[:, j]) for j in range(len(best))]
            for rows in _parts(np.any(wanted, 0), len(ids)):
                scores = anchors.scores(rows, vectors, bounds[3])
                scores[anchors.labels[rows, None] == labels] = NONE
                for j, own in enumerate(best):
                    use = wanted[j][rows]
                    some, part = rows[use], scores[use]
                    own.merge(some, np.where((part >= least[some, j, None]) & (part <= most[some, j, None]), part, NONE), ids)
        for j, own in enumerate(best):
            row, place = np.nonzero(own.scores > NONE)
            columns = anchors.ids[row], positives.ids[row, j], positives.scores[row, j], own.ids[row, place], own.scores[row, place]
            yield pa.record_batch({name.split()[0]: pa.array(x, pa.int64()) for name, x in zip(FOUND.split(", "), columns)})

    return negatives


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of every row for which ``anchor`` is true.

    ``rows`` has id, label (both whole numbers) and vector; other columns are not used. The
    score of two rows is the inner product of their vectors, multiplied by 256 and rounded
    down. The positives of an anchor are its ``positives`` best other rows of the same label.
    For each, the ``negatives`` best rows of other labels count whose scores lie between the
    given hundredths of the positive's score. Ties go to the smaller identifier.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null id, label, vector or component or a component that isn't
    finite take no part, nor do vectors with a length of a million or more. A shorter vector
    is filled up with zeros. Of rows that repeat an identifier the smallest counts, by label
    and then by vector; it is an anchor if any of them is.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"), F.max("anchor").alias("anchor"))
    usable = kept(one.select("id", "own.label", "own.vector", "anchor"), "vectors")
    width = max(1, usable.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = usable.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    vectors = _rounded(sample, width)
    references = choose_references(vectors[_lengths(vectors) < LONGEST])
    placed = kept(usable.mapInArrow(_places(references), "id long, label long, vector binary, anchor boolean, cell int, angle double"), "placed_vectors")
    # The identifier lets rows of the same direction go to several partitions.
    ordered = placed.repartitionByRange("cell", "angle", "id").sortWithinPartitions("cell", "angle", "id")
    chunks = kept(ordered.select("id", "label", "vector").mapInArrow(_chunks(references), CHUNKS), "vector_chunks")

    asked = placed.where("anchor").select("id", "label", "vector")
    blocks = asked.count() * 4 * width // ANCHOR_BYTES + 1
    path = job_dir(spark, "hard_negatives")
    for block in range(blocks):
        own = Anchors(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow(), references)
        found = chunks.mapInArrow(_positives(spark.sparkContext.broadcast(own), positives), "anchor long, id long, score long")
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= positives).toArrow()
        best = _Best(len(own.ids), positives)
        at = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        best.scores[at], best.ids[at] = found["score"].to_numpy(), found["id"].to_numpy()
        found = chunks.mapInArrow(_negatives(spark.sparkContext.broadcast((own, best)), negatives, window), FOUND)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
        found.withColumn("rank", rank).where(F.col("rank") <= negatives).write.mode("append").parquet(path)
    return spark.read.schema(FOUND + ", rank int").parquet(path).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
