"""Mines collocations: phrases whose parts stand together more often than their counts suggest.

Phrases are counted width by width. A phrase can only be frequent if the two phrases that
lack its first or its last word are, so each width reads the texts with a filter of the
frequent phrases one word shorter. The filter has a fixed size; what it lets through by
mistake costs time and changes nothing.

Each task counts in a burst trie: its nodes are first words, and a container holds what
follows a range of neighbouring nodes, packed to numbers. A container that grows too large
bursts between two nodes. When the trie reaches its limit, the largest containers leave it
as runs in order, and Spark adds up the runs of all tasks by the first word of the phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catprism.llm.similar_sets import passes, row_filter
from catprism.llm.text_kernels import blocks, mix, slices
from catprism.sources.tables import kept

RUNS = "lang string, phrase string, n long"
UNKNOWN = "und"
#: Lower-cases A-Z, makes tabs blanks, and marks every end of a piece by a full stop.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)
#: Bits of a word's number, and how many words are packed into one value.
BITS, PACKED = 20, 3
#: Words that are read at a time. The same number may have been seen before, so that all numbers fit.
READ = (1 << (BITS - 1)) - 16
BURST, LIMIT = 1 << 17, 1 << 22  # phrases in a container and in a trie
#: Parts into which the phrases after one first word are dealt, as a word can start a large share of all phrases.
SLICES = 64


def tokens(texts: Iterable[bytes]) -> list[bytes]:
    """The words of all texts, with a full stop wherever a piece of text ends."""
    return b".".join(texts).translate(_LETTERS).replace(b".", b" . ").split()


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, seed=xxhash.xxh3_64_intdigest(lang))


def joint_hashes(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, from a list of the hashes of its first words, second words and so on."""
    joint = np.zeros(len(words[0]), np.uint64)
    for i, hashes in enumerate(words):
        joint = mix(joint + hashes + np.uint64(i + 1))
    return joint.view(np.int64)


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct (node, rest) pairs in order, and the sum of their counts."""
    node, rest, n = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((rest, node))
    node, rest, n = node[order], rest[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (rest[1:] != rest[:-1]))))
    return node[first], rest[first], np.add.reduceat(n, first)


class PhraseTrie:
    """Counts of phrases of one width, given as rows of word numbers below 2**BITS."""

    def __init__(self, width: int):
        self.width, self.below = width, min(width - 1, PACKED)
        self.clear()

    def clear(self) -> None:
        self.starts, self.containers, self.sizes = [0], [[]], [0]

    def _pack(self, words: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(words), np.int64)
        for column in words.T:
            packed = packed << BITS | column
        return packed

    def add(self, phrases: np.ndarray) -> None:
        if not len(phrases):
            return
        above = self.width - self.below
        found = _summed([(self._pack(phrases[:, :above]), self._pack(phrases[:, above:]), np.ones(len(phrases), np.int64))])
        cuts = [0, *np.searchsorted(found[0], self.starts[1:]).tolist(), len(found[0])]
        for i in reversed(range(len(self.starts))):  # a burst moves only what stands behind
            if cuts[i] < cuts[i + 1]:
                self.containers[i].append(tuple(x[cuts[i] : cuts[i + 1]] for x in found))
                self.sizes[i] += cuts[i + 1] - cuts[i]
                if self.sizes[i] > BURST:
                    self._settle(i)

    def _settle(self, i: int) -> None:
        """Adds up a container, and bursts it if it is still large and holds more than one node."""
        node, rest, n = _summed(self.containers[i])
        middle = int(np.searchsorted(node, node[len(node) // 2]))
        if 2 * len(node) > BURST and middle:
            parts = [(node[:middle], rest[:middle], n[:middle]), (node[middle:], rest[middle:], n[middle:])]
            self.starts.insert(i + 1, int(node[middle]))
            self.containers[i : i + 1] = [[part] for part in parts]
            self.sizes[i : i + 1] = [len(part[0]) for part in parts]
        else:
            self.containers[i], self.sizes[i] = [(node, rest, n)], len(node)

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Takes out the largest containers until ``keep`` phrases are left; yields the words and counts of each, in order."""
        for i in sorted(range(len(self.sizes)), key=self.sizes.__getitem__, reverse=True):
            if sum(self.sizes) <= keep:
                return
            node, rest, n = _summed(self.containers[i])
            self.containers[i], self.sizes[i] = [], 0
            above = self.width - self.below
            columns = [node >> BITS * (above - 1 - k) for k in range(above)] + [rest >> BITS * (self.below - 1 - k) for k in range(self.below)]
            yield np.stack(columns, 1) & ((1 << BITS) - 1), n


class _Numbers(dict):
    """Numbers the words of one language as they come up."""

    def __init__(self, words: list[bytes]):
        super().__init__({b".": 0})
        self.words = words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


class PhraseCounter:
    """Counts the phrases of the texts of a task and writes them out as runs."""

    def __init__(self, width: int, filter_: np.ndarray | None):
        self.trie, self.width, self.filter = PhraseTrie(width), width, filter_
        self.total: dict[str, int] = defaultdict(int)
        self._forget()

    def _forget(self) -> None:
        self.words, self.langs, self.numbers = [b"."], [""], {}
        self.hashes = np.zeros(1, np.uint64)

    def read(self, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        words = tokens(texts)
        for start in range(0, len(words), READ):
            if len(self.words) > READ:
                yield from self.runs(0)
                self._forget()
            # Phrases across the cut belong to the part before it.
            self._count(lang, words[start : start + READ + self.width - 1], READ)
            if sum(self.trie.sizes) > LIMIT:
                yield from self.runs(LIMIT // 2)

    def _count(self, lang: str, words: list[bytes], starts: int) -> None:
        numbers = self.numbers.setdefault(lang, _Numbers(self.words))
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.langs += [lang] * (len(self.words) - len(self.langs))
        real = ids > 0
        if self.filter is None:
            self.total[lang] += int(real[:starts].sum())
            at = np.flatnonzero(real)
        else:
            new = [word_hash(lang, word) for word in self.words[len(self.hashes) :]]
            self.hashes = np.concatenate((self.hashes, np.array(new, np.uint64)))
            count, hashes = max(0, len(ids) - self.width + 2), self.hashes[ids]
            known = passes(self.filter, joint_hashes([hashes[i : i + count] for i in range(self.width - 1)]))
            for i in range(self.width - 1):
                known &= real[i : i + count]
            at = np.flatnonzero(known[:-1] & known[1:])
        at = at[at < starts]
        self.trie.add(ids[at[:, None] + np.arange(self.width)])

    def runs(self, keep: int) -> Iterator[pa.RecordBatch]:
        if keep == 0:
            total, self.total = self.total, defaultdict(int)
            yield pa.record_batch({"lang": pa.array([*total], pa.string()), "phrase": pa.array([""] * len(total), pa.string()), "n": pa.array([*total.values()], pa.int64())})
        words, langs = pa.array(self.words, pa.string()), pa.array(self.langs, pa.string())
        for phrases, n in self.trie.spill(keep):
            text = pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in phrases.T), " ")
            yield pa.record_batch({"lang": langs.take(pa.array(phrases[:, 0])), "phrase": text, "n": pa.array(n)})
        if keep == 0:
            self.trie.clear()


def _runs(width: int, filter_: Broadcast[np.ndarray] | None):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(width, filter_.value if filter_ else None)
        for batch in slices(batches):
            texts = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[lang].append(text.as_py())
            for lang in texts:
                for block in blocks(texts[lang]):
                    yield from counter.read(lang, block)
        yield from counter.runs(0)

    return runs


def _hashed(width: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            words = np.array([word_hash(lang, word) for lang, phrase in pairs for word in phrase.encode().split(b" ")], np.uint64)
            yield pa.record_batch({"row": pa.array(joint_hashes([*words.reshape(-1, width).T]))})

    return hashed


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Phrases of up to ``longest`` words found ``least`` times or more: lang, phrase, width and n.

    A phrase of width 0 counts all words of its language. Words are lower-cased (A-Z) and
    end at blanks and tabs; phrases don't go beyond any of ``. , ; : ! ?`` or a line break.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found, filter_ = None, None
    for width in range(1, longest + 1):
        runs = texts.mapInArrow(_runs(width, filter_), RUNS)
        part = F.hash("lang", F.substring_index("phrase", " ", 1)).cast("long") + F.pmod(F.hash("phrase"), F.lit(SLICES))
        dealt = runs.withColumn("part", part).repartition("part")
        counts = dealt.groupBy("part", "lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
        size = F.when(F.col("phrase") == "", 0).otherwise(width).alias("width")
        counts = kept(counts.where("phrase != '' OR n > 0").select("lang", "phrase", size, "n"), "phrases")
        found = found.unionByName(counts) if found else counts
        if width < longest:
            rows = counts.where(F.col("width") == width).select("lang", "phrase").mapInArrow(_hashed(width), "row long")
            filter_ = docs.sparkSession.sparkContext.broadcast(row_filter(rows))
    return found


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n and score.

    A candidate has 2 to ``longest`` words and ``a`` occurrences, ``least`` or more. Cut in
    two parts that occur ``l`` and ``r`` times among the ``n`` words of the language, it
    scores ``1000 * a * n / (l * r)``, rounded down; its lowest-scoring cut counts, the first
    of several. A candidate that never occurs outside a longer one is left out. Ties go to
    the more frequent phrase, then to the first in byte order. A null language is ``und``; null
    and empty texts have no words, repeated rows count again, and an empty table gives no rows.
    """
    counts = frequent_phrases(docs, longest, least)
    phrases = counts.where("width >= 2")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "width", F.explode(F.expr("sequence(1, width - 1)")).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - width)")})
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.where("width > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    cuts = cuts.join(counts.where("width = 0").groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    score = F.expr("(1000 * CAST(a AS DECIMAL(38, 0)) * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase inside a longer one with the same count is inside one that is longer by one word, too.
    longer = phrases.where("width > 2").select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', width - 1)"), F.expr("substring_index(phrase, ' ', 1 - width)"))).alias("phrase"), F.col("n").alias("a"))
    ranked = scored.join(longer, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
