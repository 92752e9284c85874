"""Exact deduplication of whole texts with compressed radix tries.

Rows are dealt out by the length and a hash of their text. Each partition adds the full
byte strings, below their length and hash, to one Patricia trie. Its terminal nodes hold
the identifier that stays and the identifiers and number of all copies, so texts are
compared byte by byte and a hash collision can't merge two of them.

A partition is read in the order of lengths and hashes. When its trie has grown to a
limit, every subtree but the one in use is finished: its owners are written out and it is
let go. Memory so stays bounded however many texts a partition has.

Copies inside one batch of rows are folded together in the same way before the
shuffle. A text that makes up a third of all rows so crosses the network once for
each batch, not once for each copy. Where a text has many copies, their identifiers don't
follow it into its partition: they are spread evenly, and meet their owner in a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from catprism.sources.tables import kept

#: Bytes that the trie of a partition may hold before finished subtrees are written out.
TRIE_BYTES = 1 << 25
#: Identifiers that a node, or a row before the shuffle, may hold.
IDS_HELD = 64
#: What a node takes besides its text.
NODE_BYTES = 500


class PatriciaTrie:
    """Byte strings under compressed edges; a terminal node keeps the first owner it was given."""

    __slots__ = ("edges", "owner")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, PatriciaTrie]] = {}
        self.owner = None

    def insert(self, text: bytes, owner):
        """Adds a string unless it is there; returns the owner of its terminal node."""
        node, at = self, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                leaf = PatriciaTrie()
                node.edges[text[at]] = (text[at:] if at else text, leaf)
                node = leaf
                break
            label, child = edge
            if not text.startswith(label, at):
                shared = _shared(label, text, at)
                fork = PatriciaTrie()
                fork.edges[label[shared]] = (label[shared:], child)
                node.edges[text[at]] = (label[:shared], fork)
                node, at = fork, at + shared
            else:
                node, at = child, at + len(label)
        if node.owner is None:
            node.owner = owner
        return node.owner

    def owners(self) -> Iterator:
        """The owners of all terminal nodes."""
        nodes = [self]
        while nodes:
            node = nodes.pop()
            if node.owner is not None:
                yield node.owner
            nodes.extend(child for _, child in node.edges.values())


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common start of an edge's label and the text from a position; halves the range at each step."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


#: A row is either a text with its largest identifier and its copies, or (without a text) identifiers of one.
FOLDED = pa.schema(
    {"size": pa.int64(), "hash": pa.int64(), "top": pa.int64(), "copies": pa.int64(), "ids": pa.list_(pa.int64()), "text": pa.binary(), "text_sha256": pa.string()}
)
#: Without ids, a row is the owner of a text; without group_size, it has identifiers that still need theirs.
OWNED = pa.schema({"ids": pa.list_(pa.int64()), "keep_id": pa.int64(), "group_size": pa.int64(), "text_sha256": pa.string()})


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, schema.types)], schema=schema)


def _fold(ids_held: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each different text of a batch, and one more for the identifiers of many copies."""
        for batch in batches:
            trie, groups = PatriciaTrie(), []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = (text.as_py() or b"").lower()
                group = trie.insert(text, len(groups))
                if group == len(groups):
                    groups.append((text, []))
                groups[group][1].append(doc_id)
            del trie
            rows = []
            for text, ids in groups:
                name, top = xxhash.xxh3_64_intdigest(text) - (1 << 63), max((i for i in ids if i is not None), default=None)
                many = len(ids) > ids_held
                rows.append((len(text), name, top, len(ids), None if many else ids, text, None))
                if many:
                    rows.append((-1, top, None, 0, ids, None, hashlib.sha256(text).hexdigest()))
            yield _batch(rows, FOLDED)

    return fold


class _Owner:
    """What a terminal node knows of its text. ``apart``: some identifiers went on without their owner."""

    __slots__ = ("top", "copies", "ids", "apart", "sha256")

    def __init__(self) -> None:
        self.top, self.copies, self.ids, self.apart, self.sha256 = None, 0, [], False, None

    def rows(self) -> Iterator[tuple]:
        """Rows of ``OWNED`` for a finished node."""
        if not self.apart:
            yield self.ids, self.top, self.copies, self.sha256
            return
        yield None, self.top, self.copies, self.sha256
        if self.ids:
            yield self.ids, None, None, self.sha256


def _own(trie_bytes: int, ids_held: int):
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds the owner of each text. Rows come by size and hash."""
        trie, used, last = PatriciaTrie(), 0, None
        for batch in batches:
            passed = []
            for size, name, top, copies, ids, text, sha256 in zip(*batch.columns):
                if not text.is_valid:
                    passed.append((ids.as_py(), None, None, sha256.as_py()))
                    continue
                key, text = (size.as_py(), name.as_py()), text.as_py()
                if key != last and used > trie_bytes:
                    yield _batch((row for owner in trie.owners() for row in owner.rows()), OWNED)
                    trie, used = PatriciaTrie(), 0
                last, path = key, size.as_py().to_bytes(8, "big") + name.as_py().to_bytes(8, "big", signed=True) + text
                owner = trie.insert(path, new := _Owner())
                if owner is new:
                    owner.sha256 = hashlib.sha256(text).hexdigest()
                    used += len(path) + NODE_BYTES
                owner.top = max((x for x in (owner.top, top.as_py()) if x is not None), default=None)
                owner.copies += copies.as_py()
                owner.apart |= not ids.is_valid
                owner.ids += ids.as_py() or ()
                if len(owner.ids) > ids_held:
                    passed.append((owner.ids, None, None, owner.sha256))
                    owner.ids, owner.apart = [], True
            yield _batch(passed, OWNED)
        yield _batch((row for owner in trie.owners() for row in owner.rows()), OWNED)

    return own


def text_owners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", trie_bytes: int = TRIE_BYTES, ids_held: int = IDS_HELD) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. The largest identifier of equal texts stays. Rows that repeat an
    identifier count in ``group_size``, and all copies of the kept identifier are
    kept. A null identifier is larger than none; where a text has no other, keep_id
    is null and its rows are kept. Other columns of the input aren't read.

    ``trie_bytes`` and ``ids_held`` bound what a task holds; they don't change the result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    dealt = rows.mapInArrow(_fold(ids_held), from_arrow_schema(FOLDED)).repartition("size", "hash").sortWithinPartitions("size", "hash")
    owned = kept(dealt.mapInArrow(_own(trie_bytes, ids_held), from_arrow_schema(OWNED)), "text_owners")
    owners = owned.where("ids is null").drop("ids")
    apart = owned.where("group_size is null").select("ids", "text_sha256").join(owners, "text_sha256")
    return (
        owned.where("ids is not null and group_size is not null")
        .unionByName(apart)
        .select(F.explode("ids").alias("doc_id"), "keep_id", "group_size", "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose text is not a copy of another row's with a larger identifier, all columns kept."""
    dropped = text_owners(docs, doc_id, text).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[doc_id].eqNullSafe(dropped["_dropped"]), "left_anti")
