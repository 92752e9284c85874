"""Language identification that allows for several languages in one document.

Each language has a distribution of byte trigrams, hashed to a fixed number of
cells. A document is cut into spans of a few trigrams. Expectation-maximisation
finds the share of each language from the likelihoods of the spans, and a language
joins the set of a document only while it raises the likelihood by more than its
penalty. The language with the largest share is the document's main language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.llm.text_kernels import blocks

CELLS = 1 << 16
SPAN = 24
SPANS_AT_ONCE = 1 << 13  # whose trigrams are looked up together, which bounds the memory of long texts
ROUNDS = 12
#: Gain in log-likelihood that one more language must bring, besides half the logarithm of the number of spans.
PENALTY = 12.0
UNKNOWN = "und"
#: Bytes that aren't letters become spaces; all bytes beyond ASCII may belong to letters.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and log-probabilities by trigram cell and language; its size is cells times languages."""

    names: list[str]
    logs: np.ndarray


def letters(text: str | None) -> bytes:
    """Words of letters in lower case between single spaces; empty if the text has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" " + b" ".join(text.lower().encode().translate(LETTERS).split()) + b" "


def trigram_cells(data: np.ndarray) -> np.ndarray:
    """The cell of the trigram at each byte but the last two."""
    grams = data[:-2].astype(np.uint32) << np.uint32(16) | data[1:-1].astype(np.uint32) << np.uint32(8) | data[2:]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Counts the trigrams of every row that has a language.

    Only sums by language and cell leave the tasks. Rows without text or language add nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                if known := letters(raw.as_py()):
                    cells = np.bincount(trigram_cells(np.frombuffer(known, np.uint8)), minlength=1)
                    own = sums.setdefault(name, np.zeros(CELLS, np.int64))
                    own[: len(cells)] += cells
        for name, own in sums.items():
            cells = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([name] * len(cells)), "cell": pa.array(cells, pa.int32()), "n": pa.array(own[cells])})

    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang), F.col(text))
    sums = rows.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(sums["lang"].to_pylist()))
    counts = np.full((CELLS, len(names)), 0.5)
    place = {name: i for i, name in enumerate(names)}
    columns = [place[name] for name in sums["lang"].to_pylist()]
    counts[sums["cell"].to_numpy(), columns] += sums["n"].to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(0)).astype(np.float32))


def _shares(likelihood: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log-likelihood they reach."""
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(shares, sizes, 0)
        total = joint.sum(1, keepdims=True)
        shares = np.add.reduceat(joint / np.maximum(total, 1e-300), first) / sizes[:, None]
    reached = np.log(np.maximum((likelihood * np.repeat(shares, sizes, 0)).sum(1), 1e-300))
    return shares, np.add.reduceat(reached, first)


def _span_logs(cells: np.ndarray, across: np.ndarray, spans: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each span in each language. Trigrams ``across`` two texts count for nothing."""
    counts = np.ones((len(cells), 1), bool)
    counts[across] = False
    edges = [*spans[::SPANS_AT_ONCE], len(cells)]
    sums = [
        np.add.reduceat(model.logs[cells[start:end]] * counts[start:end], spans[i * SPANS_AT_ONCE : (i + 1) * SPANS_AT_ONCE] - start)
        for i, (start, end) in enumerate(zip(edges, edges[1:]))
    ]
    return np.concatenate(sums).astype(np.float64)


def language_shares(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """One row of shares for each text of letters; languages outside its set have 0."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(x) for x in texts])
    starts = ends - [len(x) for x in texts]
    cells = trigram_cells(data)
    sizes = (ends - starts - 2 + SPAN - 1) // SPAN
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    spans = np.repeat(starts, sizes) + SPAN * (np.arange(sizes.sum()) - np.repeat(first, sizes))
    logs = _span_logs(cells, np.concatenate((ends[:-1] - 2, ends[:-1] - 1)).astype(int), spans, model)
    top = logs.max(1, keepdims=True)
    likelihood = np.exp(logs - top)
    alone = np.add.reduceat(logs - top, first)
    chosen = np.zeros_like(alone)
    chosen[np.arange(len(texts)), alone.argmax(1)] = 1
    result, reached = chosen.copy(), alone.max(1)
    price = PENALTY + 0.5 * np.log(sizes)
    full, most = _shares(likelihood, first, sizes, np.ones_like(alone))
    # No set beats all languages together, so a text is done once even these don't repay one more language.
    open_ = np.flatnonzero(most - reached > price)
    while len(open_):
        rank = np.where(chosen[open_] > 0, -1, full[open_])
        chosen[open_, rank.argmax(1)] = 1
        own = np.concatenate([np.arange(first[i], first[i] + sizes[i]) for i in open_])
        at = np.concatenate(([0], np.cumsum(sizes[open_])[:-1]))
        shares, now = _shares(likelihood[own], at, sizes[open_], chosen[open_])
        better = now - reached[open_] > price[open_]
        result[open_[better]], reached[open_[better]] = shares[better], now[better]
        open_ = open_[better & (chosen[open_].sum(1) < chosen.shape[1])]
        open_ = open_[most[open_] - reached[open_] > price[open_]]
    return result


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "language") -> DataFrame:
    """Adds a struct with the main language, its share (score) and the whole set of languages with their shares.

    The main language is ``und`` with score 0 and an empty set where a text is null or
    has no letter, or where the model knows no language. Ties go to the language that
    comes first by name. A column that has the struct's name already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.map_(pa.string(), pa.float64()))])

    @F.arrow_udf("lang string, score double, languages map<string,double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = shared.value.names
        for column in batches:
            rows = [{"lang": UNKNOWN, "score": 0.0, "languages": []} for _ in range(len(column))]
            at = 0
            for group in blocks(letters(x.as_py()) for x in column):
                known = [i for i, x in enumerate(group) if x and names]
                for i, own in zip(known, language_shares([group[i] for i in known], shared.value) if known else ()):
                    spoken = [(names[k], float(own[k])) for k in np.argsort(-own, kind="stable") if own[k] > 0]
                    rows[at + i] = {"lang": spoken[0][0], "score": min(1.0, spoken[0][1]), "languages": spoken}
                at += len(group)
            yield pa.array(rows, kind)

    # Spark repeats a deterministic function in each filter and column that uses its result.
    return docs.withColumn(language, identified.asNondeterministic()(F.col(text)))


def document_languages(docs: DataFrame, held_out) -> DataFrame:
    """Predicts the language of every document with a model of those that aren't held out.

    Returns doc_id, held_out, lang_pred and score.
    """
    rows = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    found = identify(rows.drop("lang"), train(rows.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.languages")
