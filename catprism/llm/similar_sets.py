"""Links between similar sets, from keys that similar sets share.

Every distinct set has an identifier (a hash of its content, so copies are one set),
its size, and a fingerprint: for each of a number of cells, more for large sets, whether
an odd number of its elements fall there. Two fingerprints differ in no more cells than the sets
differ in elements, so they rule pairs out without error.

Sets that share a key might be similar. Linking all of them with each other would
grow with the square of a group, so it is done in two steps:

1. Each set of a group is compared with the group's smallest identifier. The links
   found this way already join most groups of copies to components.
2. Within a group, only sets that are still in different components are compared,
   and of these only the ones outside the group's largest component with the rest.

Both steps verify the actual elements, and no pair that shares a key is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catprism.llm.components import connected_components
from catprism.llm.text_kernels import mix
from catprism.sources.tables import kept, release

#: Columns of sets. ``row`` tells which row of the source a set is from, and ``place`` where in it.
SETS = "row long, place int, id long, size int, cells array<long>"
#: Columns of keys. A row is either a set in a group or a packed part of one bucket of keys.
KEYS = "bucket int, keys binary, ids binary, key long, id long, center long"
SETS_PER_BUCKET = 8_000
#: Bits of the filter that picks source rows to read again; it is a fixed 2 MB.
FILTER_BITS = 1 << 24
#: Keys that a set lists to tell whether it meets another set under a smaller key as well.
KEYS_LISTED = 16


def element_sum(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An identifier for each set of distinct elements, whatever their order."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(elements))))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def parity_cells(elements: np.ndarray, sizes: np.ndarray, longs: int) -> pa.Array:
    """The fingerprint of each set: ``longs`` 64-bit values, or four times as many if the set has an element for each bit."""
    widths = np.where(sizes < 64 * longs, longs, 4 * longs)
    ends = np.cumsum(widths)
    place = np.repeat(64 * (ends - widths), sizes) + (mix(elements) % np.repeat(64 * widths, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=64 * widths.sum()).astype(np.uint8) & 1
    return pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.array(np.packbits(odd).view(np.int64)))


def groups(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, id) pairs in order, with the smallest id of their key and the size of its group."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    if not len(keys):
        return keys, ids, ids, ids
    # Most keys have a single identifier, so only the others need a second order.
    same = keys[1:] == keys[:-1]
    shared = np.flatnonzero(np.concatenate((same, [False])) | np.concatenate(([False], same)))
    ids[shared] = ids[shared][np.lexsort((ids[shared], keys[shared]))]
    new_key = np.concatenate(([True], keys[1:] != keys[:-1]))
    distinct = new_key | np.concatenate(([True], ids[1:] != ids[:-1]))
    keys, ids, first = keys[distinct], ids[distinct], np.flatnonzero(new_key[distinct])
    sizes = np.diff(np.concatenate((first, [len(keys)])))
    return keys, ids, np.repeat(ids[first], sizes), np.repeat(sizes, sizes)


def set_rows(rows, places, ids: np.ndarray, sizes: np.ndarray, cells: pa.Array) -> pa.RecordBatch:
    """Rows of ``SETS``."""
    columns = {"row": (rows, pa.int64()), "place": (places, pa.int32()), "id": (ids, pa.int64()), "size": (sizes, pa.int32())}
    return pa.record_batch({name: pa.array(*column) for name, column in columns.items()} | {"cells": cells})


def key_rows(keys: np.ndarray, ids: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``KEYS`` for the keys of a batch.

    Groups within the batch are written out as such, and only their smallest set goes on
    to meet other batches, so a key that very many sets share is one entry for each batch.
    """
    bucket = keys.view(np.uint64) % np.uint64(buckets)
    # The bucket and 32 bits tell keys apart well enough, as every pair that meets is verified.
    keys, ids, center, size = groups((bucket << np.uint64(32) | keys.view(np.uint64) >> np.uint64(32)).view(np.int64), ids)
    many = size > 1
    # Finished groups are dealt out evenly, whatever their key.
    yield _batch(int(many.sum()), bucket=pa.array(np.arange(many.sum()) % buckets, pa.int32()), key=pa.array(keys[many]), id=pa.array(ids[many]), center=pa.array(center[many]))
    keys, ids = keys[ids == center], ids[ids == center]
    used, first = np.unique(keys >> 32, return_index=True)  # keys are in order, and so are their buckets
    ends = [*first[1:], len(keys)]
    packed = [[x[a:b].tobytes() for a, b in zip(first, ends)] for x in (keys.astype(np.uint32), ids)]
    yield _batch(len(used), bucket=pa.array(used, pa.int32()), keys=pa.array(packed[0], pa.binary()), ids=pa.array(packed[1], pa.binary()))


_KINDS = {"bucket": pa.int32(), "keys": pa.binary(), "ids": pa.binary(), "key": pa.int64(), "id": pa.int64(), "center": pa.int64()}


def _batch(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({name: columns.get(name, pa.nulls(rows, kind)) for name, kind in _KINDS.items()})


def _bucket_groups(bucket: pa.Table) -> pa.Table:
    """The groups that the packed keys of a bucket form, and those that came finished."""
    packed = bucket.select(["keys", "ids"]).drop_null()
    keys, ids = (np.frombuffer(b"".join(x.as_py() for x in packed[name]), kind) for name, kind in (("keys", np.uint32), ("ids", np.int64)))
    keys, ids, center, size = groups(keys.astype(np.int64) | bucket["bucket"][0].as_py() << 32, ids)
    met = pa.table({name: pa.array(x[size > 1], pa.int64()) for name, x in (("key", keys), ("id", ids), ("center", center))})
    return pa.concat_tables([met, bucket.select(["key", "id", "center"]).drop_null()])


def _folded(cells: Column) -> Column:
    """The short fingerprint of a set that has a long one: an element's cell in it is its long cell modulo a quarter of their number."""
    xor = lambda x, y: x.bitwiseXOR(y)
    width = F.shiftright(F.size(cells), 2)
    first, second, third, fourth = (F.slice(cells, width * i + 1, width) for i in range(4))
    return F.zip_with(F.zip_with(first, second, xor), F.zip_with(third, fourth, xor), xor)


def _may_link(a: str, b: str, share: int) -> Column:
    """False only for pairs whose sizes or fingerprints rule out ``share`` hundredths of their union in common."""
    size_a, size_b, cells_a, cells_b = (F.col(f"{x}.{name}") for name in ("size", "cells") for x in (a, b))
    short_a = F.when(F.size(cells_a) > F.size(cells_b), _folded(cells_a)).otherwise(cells_a)
    short_b = F.when(F.size(cells_b) > F.size(cells_a), _folded(cells_b)).otherwise(cells_b)
    differ = F.aggregate(F.zip_with(short_a, short_b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda sum_, x: sum_ + x)
    sizes = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * share
    return sizes & (differ * (100 + share) <= (size_a + size_b) * (100 - share))


def row_filter(rows: DataFrame) -> np.ndarray:
    """A fixed-size bit map in which the bit of every value of ``row`` is set."""
    bit = F.pmod("row", F.lit(FILTER_BITS))
    words = rows.groupBy((bit / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(row, {FILTER_BITS}) % 64 as int))")).alias("bits")).toArrow()
    filter_ = np.zeros(FILTER_BITS // 64, np.int64)
    filter_[words["word"].to_numpy()] = words["bits"].to_numpy()
    return filter_.view(np.uint8)


def passes(filter_: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether the bit of each value is set; false for no value the filter was made of."""
    bit = rows % FILTER_BITS
    return (filter_[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def key_groups(keys: DataFrame) -> DataFrame:
    """key, id and center (the smallest identifier that was met) for every set that shares a key with another one."""
    return kept(keys.groupBy("bucket").applyInArrow(_bucket_groups, "key long, id long, center long"), "groups")


def centered_pairs(members: DataFrame) -> DataFrame:
    """Each set of a group with the center of the group, as a and b."""
    return members.where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()


def possible_pairs(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """The pairs that sizes and fingerprints don't rule out."""
    first = sets.select(F.col("id").alias("a"), F.struct("size", "cells").alias("s"))
    second = sets.select(F.col("id").alias("b"), F.struct("size", "cells").alias("t"))
    return kept(pairs.join(first, "a").join(second, "b").where(_may_link("s", "t", share)).select("a", "b"), "pairs")


def separate_pairs(members: DataFrame, roots: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """The pairs a and b that share a key, are in different components and may be similar.

    Of two sets outside of the largest component of their group and of those outside and inside, none is left out.
    ``sets`` has id, size and cells.
    """
    placed = kept(members.select("key", "id").distinct().join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "placed_sets")
    # Few groups are in several components, and only these need a closer look.
    apart = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("n > 2 and low != high")
    content = F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("content")
    split = placed.join(apart.select("key"), "key", "left_semi").groupBy("key").agg(F.count("*").alias("n"), F.mode("root", True).alias("main"), content)
    # Copies share many keys, and most of their groups hold the same sets: one of these is enough.
    split = split.dropDuplicates(["n", "content"]).select("key", "main")
    listed = F.slice(F.array_sort(F.collect_set("key").over(Window.partitionBy("id"))), 1, KEYS_LISTED)
    open_ = kept(placed.join(split, "key").withColumn("keys", listed).join(sets, "id"), "open_groups")
    release(placed)
    a, b = open_.where("root != main").alias("s"), open_.alias("t")
    separate = (F.col("s.key") == F.col("t.key")) & (F.col("s.root") != F.col("t.root")) & ((F.col("t.root") == F.col("t.main")) | (F.col("s.id") < F.col("t.id")))
    # Similar sets share many keys: a pair counts where it meets first. A key missing in the lists only repeats a pair.
    earlier = F.array_min(F.array_intersect("s.keys", "t.keys")) < F.col("s.key")
    met = a.join(b, separate & _may_link("s", "t", share) & ~F.coalesce(earlier, F.lit(False)))
    pairs = kept(met.select(F.col("s.id").alias("a"), F.col("t.id").alias("b")).distinct(), "pairs")
    release(open_)
    return pairs


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links. The roots stand for all links found before, so only the new ones take rounds."""
    return connected_components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(links))


def linked_components(keys: DataFrame, sets: DataFrame, elements: Callable[[np.ndarray], DataFrame], share: int) -> DataFrame:
    """Components of the sets that have at least ``share`` hundredths of their union in common.

    ``keys`` has the columns of ``KEYS`` and ``sets`` those of ``SETS``. ``elements`` gets a filter of
    source rows and returns id and elements at least for the sets of these rows. Returns id
    and root for every set with a link.
    """
    members = key_groups(keys)
    used = members.select("id").distinct()
    sets = kept(sets.select("id", "size", "cells", "row").join(used, "id", "left_semi").dropDuplicates(["id"]), "sets")

    def verified(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        rows = row_filter(sets.select("id", "row").join(needed, "id", "left_semi"))
        own = kept(elements(rows).join(needed, "id", "left_semi").dropDuplicates(["id"]), "elements")
        both = pairs.join(own.select(F.col("id").alias("a"), F.col("elements").alias("x")), "a").join(
            own.select(F.col("id").alias("b"), F.col("elements").alias("y")), "b"
        )
        common = F.size(F.array_intersect("x", "y"))
        links = kept(both.where(common * 100 >= (F.size("x") + F.size("y") - common) * share).select("a", "b"), "links")
        release(pairs, own)
        return links

    roots = connected_components(verified(possible_pairs(centered_pairs(members), sets, share)))
    links = verified(separate_pairs(members, roots, sets.drop("row"), share))
    release(members, sets)
    return joined_components(roots, links)
