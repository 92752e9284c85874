"""Language-model scores of documents by prediction by partial matching (PPM).

The model is a trie of byte contexts up to a fixed order with the counts of the
bytes that follow. A byte that a context has never seen costs an escape to the next
shorter context, where the followers that were just ruled out no longer count
(symbol exclusion). Escapes are estimated by method D: each different follower of a
context gives half a count to the escape.
The logarithms add up to the code length of a text, which is taken over its words in
lower case with one space between them and one end symbol.

Neither the trie nor the vocabulary is shipped as a whole. Documents are dealt into
buckets, and each bucket lists the distinct byte contexts and words it uses. The trie is
dealt into parts by the two nearest symbols of a context, so a part has all longer contexts
of its symbols and works out their values by itself; it needs no more than the counts of
single symbols and pairs, a table of fixed size. Each bucket gets back one value for each
of its keys, in their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.llm.text_kernels import Words, blocks, counted, normal

#: Symbols are the 256 byte values, the end of a text, and the filling before its start; each takes nine bits of a key.
END, START, BITS = 256, 257, 9
SYMBOLS = 258
BUCKET_BYTES = 16_000_000  # of text
MOST_PARTS = 4096
END_WORD = 0  # the key of the token that ends each text

KEYS = "part int, bucket int, grams binary, gram_uses binary, words binary, word_uses binary"
VALUES = "part int, bucket int, grams binary, words binary"


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """One key per symbol of each text (its context and itself), and where each text begins, with the end."""
    sizes = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(text + b"\0" for text in texts), np.uint8).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(sizes + 1)))
    data[bounds[1:] - 1] = END
    place = np.arange(len(data)) - np.repeat(bounds[:-1], sizes + 1)
    keys = data.copy()
    for back in range(1, order + 1):
        before = np.concatenate((np.full(back, START), data[:-back])) if back < len(data) else np.full(len(data), START)
        keys |= np.where(place >= back, before, START) << (BITS * back)
    return keys, bounds


def _key_order(keys: np.ndarray, parts: int, grams: bool) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct keys by part and key, and where each part begins, with the end."""
    part = (keys >> BITS & (1 << 2 * BITS) - 1 if grams else keys) % parts
    order = np.lexsort((keys, part))
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _bucket_keys(texts: list[bytes | None], order: int, train: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct byte contexts with their last symbol, and the distinct words, each with its uses in training texts."""
    grams, words, at = [], [], 0
    for block in blocks(normal(x) for x in texts):
        learn = train[at : at + len(block)].astype(np.int64)
        at += len(block)
        keys, bounds = _grams(block, order)
        found = Words(block)
        grams.append(counted([keys], [np.repeat(learn, np.diff(bounds))]))
        words.append(counted([found.hashes.view(np.int64), [END_WORD]], [np.repeat(learn, np.diff(found.bounds)), [learn.sum()]]))
    return [counted(*zip(*parts)) for parts in (grams, words)]


def _used_keys(order: int, parts: int):
    def used(group: pa.Table) -> pa.Table:
        """The keys of a bucket: one row for each part of the model."""
        packed = {"part": pa.array(np.arange(parts), pa.int32()), "bucket": pa.array(np.full(parts, group["bucket"][0].as_py()), pa.int32())}
        train = np.logical_not(group["held_out"].to_numpy())
        for name, (keys, uses) in zip(("gram", "word"), _bucket_keys([x.as_py() for x in group["text"]], order, train)):
            rank, bounds = _key_order(keys, parts, name == "gram")
            for column, values in ((f"{name}s", keys[rank]), (f"{name}_uses", uses[rank].astype(np.int32))):
                packed[column] = pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        return pa.table(packed)

    return used


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each symbol follows each other one, and how many texts end."""
    pairs = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    for batch in batches:
        for block in blocks(normal(x.as_py()) for x in batch.column(0)):
            keys, _ = _grams(block, 1)
            pairs += np.bincount((keys >> BITS) * SYMBOLS + (keys & (1 << BITS) - 1), minlength=len(pairs))
    used = np.flatnonzero(pairs)
    yield pa.record_batch({"pair": pa.array(used), "n": pa.array(pairs[used])})


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of whole numbers, exact up to 2**53."""
    return np.bincount(at, values, size).astype(np.int64)


def gram_values(keys: np.ndarray, uses: np.ndarray, pairs: np.ndarray, order: int) -> np.ndarray:
    """The log10 probability of the last symbol of each distinct key after the symbols before it.

    ``keys`` has every key that begins with any two nearest symbols of its contexts, with its number of
    uses in training texts, 0 for keys that only other texts use. ``pairs`` counts symbols
    (columns) after symbols (rows). Probabilities of all symbols after a context add up to 1.
    """
    # For each length: the place of each key's context and symbol, their counts, and the place of each context.
    symbol, before = keys & (1 << BITS) - 1, keys >> BITS & (1 << BITS) - 1
    single = pairs.sum(0)
    hits = {0: single[symbol], 1: pairs[before, symbol]}
    nodes = {}
    for k in range(2, order + 1):
        level, first, at = np.unique(keys & (1 << BITS * (k + 1)) - 1, return_index=True, return_inverse=True)
        n = _sums(at, uses, len(level))
        _, above = np.unique(level >> BITS, return_inverse=True)
        seen = n > 0
        followers = _sums(above[seen], np.ones(seen.sum()), above.max() + 1)
        # What the next shorter context counts for the followers that this one rules out.
        ruled_out = _sums(above[seen], hits[k - 1][first][seen], len(followers))
        hits[k], nodes[k] = n[at], tuple(x[above[at]] for x in (_sums(above, n, len(followers)), followers, ruled_out))
    nodes[1] = tuple(x[before] for x in (pairs.sum(1), (pairs > 0).sum(1), (pairs > 0) @ single))
    nodes[0] = tuple(np.full(len(keys), x) for x in (single.sum(), (single > 0).sum(), 0))

    value, done = np.zeros(len(keys)), np.zeros(len(keys), bool)
    out_n = out_q = np.zeros(len(keys), np.int64)
    for k in range(order, -1, -1):
        n, followers, ruled_out = nodes[k]
        total, fresh, hit = n - out_n, followers - out_q, hits[k] > 0
        pays = ~done & (n > 0) & (total > 0)
        value[pays] += np.log10((np.where(hit, hits[k] - 0.5, fresh / 2)[pays]) / total[pays])
        done |= hit
        out_n, out_q = ruled_out, followers
    return np.where(done, value, value - np.log10(max(END + 1 - (single > 0).sum(), 1)))


def _part_values(order: int, pairs, tokens: int, distinct: int):
    def values(part: pa.Table) -> pa.Table:
        """The values of a part's keys, for each bucket in the order of its own keys."""
        out = {"part": part["part"], "bucket": part["bucket"]}
        for name in ("gram", "word"):
            own = [np.frombuffer(x.as_py(), np.int64) for x in part[f"{name}s"]]
            keys, uses = counted(own, [np.frombuffer(x.as_py(), np.int32) for x in part[f"{name}_uses"]])
            if name == "gram":
                found = gram_values(keys, uses, pairs.value, order) if len(keys) else np.zeros(0)
            else:  # the sign tells known words from unknown ones
                found = np.log10((uses + 1) / (tokens + distinct + 1)) * np.where(uses > 0, 1, -1)
            out[f"{name}s"] = pa.array([found[np.searchsorted(keys, x)].astype(np.float32 if name == "gram" else np.float64).tobytes() for x in own], pa.binary())
        return pa.table(out)

    return values


def _score_bucket(order: int, parts: int, train_tokens: int):
    def scored(docs: pa.Table, values: pa.Table) -> pa.Table:
        """Adds up the values of each text's keys."""
        texts = [x.as_py() for x in docs["text"]]
        tables, rank = [], np.argsort(values["part"].to_numpy())
        for name, kind, (keys, _) in zip(("grams", "words"), (np.float32, np.float64), _bucket_keys(texts, order, np.zeros(len(texts), bool)) if texts else ()):
            own = np.zeros(len(keys))
            own[_key_order(keys, parts, name == "grams")[0]] = np.frombuffer(b"".join(values[name][int(i)].as_py() for i in rank), kind)
            tables.append((keys, own))
        sums = []
        for block in blocks(normal(x) for x in texts):
            keys, bounds = _grams(block, order)
            distinct, at = np.unique(keys, return_inverse=True)
            score = np.add.reduceat(tables[0][1][np.searchsorted(tables[0][0], distinct)][at], bounds[:-1])
            words, (known_keys, value) = Words(block), tables[1]
            at, end = np.searchsorted(known_keys, words.hashes.view(np.int64)), value[np.searchsorted(known_keys, END_WORD)]
            base = np.concatenate(([0.0], np.cumsum(-np.abs(value[at]))))[words.bounds]
            seen = np.concatenate(([0], np.cumsum(value[at] < 0)))[words.bounds]
            sums.append((np.diff(words.bounds) + 1, np.diff(seen) + (end < 0), np.diff(base) - abs(end), score))
        tokens, seen, base, score = (np.concatenate(x) for x in zip(*sums)) if sums else (np.zeros(0),) * 4
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": pa.array(tokens, pa.int64()),
                "n_known": pa.array(seen, pa.int64()),
                "train_tokens": pa.array(np.full(len(docs), train_tokens), pa.int64()),
                "base_score": pa.array(base, pa.float64()),
                "score": pa.array(score, pa.float64()),
            }
        )

    return scored


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of training texts and their uses, the ends of texts included."""
    for batch in batches:
        found = [Words(block) for block in blocks(normal(x.as_py()) for x in batch.column(0))]
        keys = [*(x.hashes.view(np.int64) for x in found), np.full(len(batch), END_WORD)]
        words, uses = counted(keys, [np.ones(len(x), np.int64) for x in keys])
        yield pa.record_batch({"word": pa.array(words), "uses": pa.array(uses)})


def in_buckets(rows: DataFrame) -> tuple[DataFrame, int]:
    """Deals texts into buckets of a bounded size, at least one for each core, and returns their number; only a longer text exceeds the size."""
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(rows.sparkSession.sparkContext.defaultParallelism, size // BUCKET_BYTES + 1)
    return rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int")), buckets


def score_documents(docs: DataFrame, held_out, order: int = 5) -> DataFrame:
    """Scores all texts with a model of those for which the column ``held_out`` is not true.

    Returns, for each row: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens that training texts have), train_tokens, base_score (log10 probability by
    single words with one added to each count) and score (log10 probability by PPM).
    A null or empty text has only the end token. Rows that repeat an identifier are
    scored one by one. Without any training text every symbol is equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = rows.where("not held_out").select("text")
    words = learnt.mapInArrow(_words, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    tokens, distinct = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    found = learnt.mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # SYMBOLS**2 at most
    pairs = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()

    rows, buckets = in_buckets(rows)
    parts = min(max(buckets, 64), MOST_PARTS)
    used = rows.groupBy("bucket").applyInArrow(_used_keys(order, parts), KEYS)
    shared = spark.sparkContext.broadcast(pairs.reshape(SYMBOLS, SYMBOLS))
    values = used.groupBy("part").applyInArrow(_part_values(order, shared, tokens, distinct), VALUES)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("bucket").cogroup(values.groupBy("bucket")).applyInArrow(_score_bucket(order, parts, tokens), schema)
