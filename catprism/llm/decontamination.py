"""Finds training documents that contain items of a benchmark.

Test items are indexed by their words for BM25. Every document is cut into passages
that overlap by half and are twice as long as the longest item, so that each
occurrence of an item lies inside one passage. Each passage is a query: block-max
WAND walks the posting lists of its words and skips items whose best possible score
stays below the threshold. Scores are shares of what an item scores against itself,
so one threshold suits short and long items. Retrieved pairs are verified by the word
shingles of question and answer.

An index holds a bounded number of items and is shipped to all tasks; a larger benchmark
is searched index by index. What scores need to know of the whole benchmark is counted
on Spark, so they don't depend on how items are dealt out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.llm.text_kernels import Words, blocks, distinct, normal, shingles
from catprism.sources.tables import kept

#: Everything but letters, digits and bytes beyond ASCII separates words.
WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))
K1, B = 1.2, 0.75
BLOCK = 16  # items in a block of a posting list
GROUPS = 64
SHINGLE = 3
INDEX_ITEMS = 10_000  # in one index, about


def words_of(text: bytes | None) -> bytes:
    return normal((text or b"").translate(WORD_BYTES))


@dataclass
class Posting:
    """The items that have a word, in order, with their scores, and the best score of each block."""

    items: list[int]
    scores: list[float]
    best: float
    block_best: list[float]


@dataclass
class Totals:
    """Of a whole benchmark: items with words, their words, those of the longest item, and how many items have each word."""

    items: int
    words: int
    longest: int
    spread: dict[int, int]


class ItemIndex:
    """A BM25 index of (item id, question, answer), which are all items unless ``totals`` tells of more."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], totals: Totals | None = None):
        texts = [(i, words_of((q or "").encode()), words_of((a or "").encode())) for i, q, a in items]
        texts = [(i, q, a) for i, q, a in texts if q or a]
        texts.sort(key=lambda x: len(x[1]) + len(x[2]))  # items of like size, and so of like scores, stand together
        self.ids = [i for i, _, _ in texts]
        self.parts = [tuple(self._part(x) for x in (q, a)) for _, q, a in texts]
        words = Words([b" ".join(x for x in (q, a) if x) for _, q, a in texts]) if texts else None
        own = [Counter(words.hashes[a:b].tolist()) for a, b in zip(words.bounds[:-1], words.bounds[1:])] if texts else []
        if totals is None:
            sizes = [sum(x.values()) for x in own]
            totals = Totals(len(own), sum(sizes), max(sizes, default=0), Counter(word for x in own for word in x))
        self.longest, count, spread = totals.longest, totals.items, totals.spread
        mean = totals.words / max(1, count)
        lists: dict[int, list[tuple[int, float]]] = {}
        for item, counts in enumerate(own):
            size = sum(counts.values())
            weights = {
                word: np.log(1 + (count - spread[word] + 0.5) / (spread[word] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean))
                for word, n in counts.items()
            }
            whole = sum(weights.values())
            for word, weight in weights.items():
                lists.setdefault(word, []).append((item, weight / whole))
        self.words = np.array(sorted(lists), np.uint64)
        self.postings = []
        for word in self.words.tolist():
            items, scores = zip(*lists[word])
            blocks_best = [max(scores[i : i + BLOCK]) for i in range(0, len(scores), BLOCK)]
            self.postings.append(Posting(list(items), list(scores), max(scores), blocks_best))
        #: The best score of each word in each of a fixed number of groups of neighbouring items.
        self.group_best = np.zeros((len(self.postings), GROUPS), np.float32)
        for word, posting in enumerate(self.postings):
            groups = np.array(posting.items) * GROUPS // len(own)
            np.maximum.at(self.group_best[word], groups, np.array(posting.scores, np.float32))

    @staticmethod
    def _part(text: bytes) -> np.ndarray:
        count = text.count(b" ") + 1
        return shingles(Words([text]), min(SHINGLE, count))[0]

    def search(self, query: list[int], threshold: float) -> list[tuple[int, float]]:
        """Items that score at least ``threshold`` for the posting lists ``query``, by block-max WAND."""
        cursors = [[self.postings[term].items[0], 0, self.postings[term]] for term in query]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound = 0.0
            for pivot, cursor in enumerate(cursors):
                bound += cursor[2].best
                if bound >= threshold:
                    break
            else:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            for cursor in ahead:  # all lists that might hold the item move up to it
                if cursor[0] < item:
                    cursor[1] = bisect_left(cursor[2].items, item, cursor[1])
            live = [c for c in ahead if c[1] < len(c[2].items)]
            if sum(c[2].block_best[c[1] // BLOCK] for c in live) >= threshold:
                score = sum(c[2].scores[c[1]] for c in live if c[2].items[c[1]] == item)
                if score >= threshold:
                    found.append((item, score))
                target = item + 1
            else:  # no item before the end of the nearest block can reach the threshold
                ends = [c[2].items[min(len(c[2].items), (c[1] // BLOCK + 1) * BLOCK) - 1] + 1 for c in live]
                target = max(item + 1, min([*ends, *(c[0] for c in cursors[pivot + 1 : pivot + 2])]))
            for cursor in live:
                cursor[1] = bisect_left(cursor[2].items, target, cursor[1])
            cursors = [c for c in live if c[1] < len(c[2].items)] + cursors[pivot + 1 :]
            for cursor in cursors:
                cursor[0] = cursor[2].items[cursor[1]]
        return found


def passage_matches(texts: list[bytes], index: ItemIndex, threshold: float, overlap: float) -> Iterator[tuple[int, int, int, float, float, float]]:
    """(text, passage, item, score, question overlap, answer overlap) of every verified pair."""
    words = Words(texts)
    if not len(words.hashes) or not len(index.words):
        return
    term = np.minimum(np.searchsorted(index.words, words.hashes), len(index.words) - 1)
    hit = index.words[term] == words.hashes
    step = max(1, index.longest)
    sizes = np.diff(words.bounds)
    halves = np.maximum(1, -(-sizes // step))
    counts = np.maximum(1, halves - 1)
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = words.bounds[text] + number * step
    end = np.minimum(start + 2 * step, words.bounds[text + 1])
    # Where all different words together stay below the threshold in every group of items, WAND has no pivot.
    first_half = np.cumsum(halves) - halves
    half = np.repeat(first_half, sizes) + (np.arange(len(hit)) - np.repeat(words.bounds[:-1], sizes)) // step
    pairs = distinct(half[hit] << 32 | term[hit])
    reach = np.zeros((halves.sum() + 1, GROUPS), np.float32)
    if len(pairs):
        used, first = np.unique(pairs >> 32, return_index=True)
        reach[used] = np.add.reduceat(index.group_best[pairs & 0xFFFFFFFF], first)
    at = first_half[text] + number
    both = reach[at] + np.where((halves[text] > 1)[:, None], reach[at + 1], 0)
    for i in np.flatnonzero(both.max(1) >= threshold * 0.999):
        a, b = start[i], end[i]
        query = distinct(term[a:b][hit[a:b]])
        if index.group_best[query].sum(0).max() < threshold * 0.999:  # words of both halves count once now
            continue
        matches = index.search(query.tolist(), threshold)
        if not matches:
            continue
        passage = Words([b""])
        passage.hashes, passage.bounds = words.hashes[a:b], np.array([0, b - a])
        pieces = [shingles(passage, width)[0] for width in range(1, SHINGLE + 1)]
        held = np.concatenate(pieces)
        for item, score in matches:
            shares = [float(np.isin(part, held).mean()) if len(part) else 1.0 for part in index.parts[item]]
            if min(shares) >= overlap:
                yield int(text[i]), int(number[i]), item, score, *shares


FOUND = {"doc_id": pa.int64(), "passage": pa.int32(), "item_id": pa.int64(), "score": pa.float64(), "question_overlap": pa.float64(), "answer_overlap": pa.float64()}


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the number of words of each item and its different words; items without words go."""
    for batch in batches:
        texts = [b" ".join(x for x in map(words_of, (q.as_py(), a.as_py())) if x) for q, a in zip(batch.column(3), batch.column(4))]
        keep = [i for i, text in enumerate(texts) if text]
        words = [Words([texts[i]]).hashes for i in keep]
        columns = [batch.column(i).take(pa.array(keep, pa.int64())) for i in range(3)]
        columns += [pa.array(map(len, words), pa.int64()), pa.array([distinct(x).view(np.int64) for x in words], pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["item_id", "question", "answer", "size", "words"])


def item_indexes(items: DataFrame) -> Iterator[tuple[ItemIndex, bool]]:
    """The indexes of a benchmark, one at a time, and whether it is the only one."""
    raw = [F.col(x).cast("binary").alias(f"{x}_bytes") for x in ("question", "answer")]
    schema = "item_id long, question string, answer string, size long, words array<long>"
    items = items.select(F.col("item_id").cast("long"), "question", "answer", *raw).mapInArrow(_item_words, schema)
    items = kept(items, "benchmark_items")
    count, words, longest = items.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    parts = -(-count // INDEX_ITEMS) or 1
    spread = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    if parts > 1:
        spread = kept(spread, "benchmark_words")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == part)
        used = spread.join(own.select(F.explode("words").alias("word")), "word", "left_semi") if parts > 1 else spread
        known = {word & 0xFFFFFFFFFFFFFFFF: n for word, n in used.collect()}
        rows = own.select("item_id", "question", "answer").collect()
        yield ItemIndex([tuple(x) for x in rows], Totals(count, words, longest, known)), parts == 1


def contaminated_passages(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.6) -> DataFrame:
    """One row per passage and item found in it: doc_id, passage (from 0), item_id, score, question_overlap and answer_overlap.

    ``items`` has item_id, question and answer. Words are compared without case (A-Z) and
    punctuation. An item is found where a passage reaches ``threshold`` of the item's own BM25
    score and holds ``overlap`` of the three-word shingles both of its question and of its
    answer; a part without words is held by any passage. Items without words are never
    found, and null or empty texts hold none. Repeated rows are reported each time.
    """
    found = None
    for index, single in item_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        part = _search(docs, shared, threshold, overlap)
        if not single:  # the next index takes the place of this one
            part = kept(part, "found_items")
            shared.destroy()
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, shared: Broadcast, threshold: float, overlap: float) -> DataFrame:
    """The verified pairs of all documents with the items of one index."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, rows = batch.column(0).to_pylist(), 0, []
            for texts in blocks(words_of(x.as_py()) for x in batch.column(1)):
                for text, passage, item, *measures in passage_matches(texts, shared.value, threshold, overlap):
                    rows.append((ids[at + text], passage, shared.value.ids[item], *measures))
                at += len(texts)
            columns = zip(*rows) if rows else [[]] * len(FOUND)
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, FOUND.values())], names=list(FOUND))

    schema = "doc_id long, passage int, item_id long, score double, question_overlap double, answer_overlap double"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(search, schema)


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Splits each text (item_id, text) before its last sentence: that is the answer, the rest is the question."""
    last = F.regexp_extract("text", r"(?s)^(.*[.!?])\s+(\S.*)$", 1)
    answer = F.regexp_extract("text", r"(?s)^(.*[.!?])\s+(\S.*)$", 2)
    return benchmark.select("item_id", F.when(last != "", last).otherwise(F.col("text")).alias("question"), answer.alias("answer"))


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The best passage of every document and item: doc_id, item_id, passage, score and both overlaps."""
    found = contaminated_passages(docs, items)
    best = F.max(F.struct("score", (-F.col("passage")).alias("before"), "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("passage"), "best.score", "best.question_overlap", "best.answer_overlap"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item is found, all columns kept."""
    found = contaminated_passages(docs, items).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found"]), "left_anti")
