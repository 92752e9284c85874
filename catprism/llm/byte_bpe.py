"""Byte-level BPE encoding and decoding of text columns.

Token ids are kept as one binary value per text: little-endian unsigned 32-bit
integers, the layout of token shards. A piece of text is covered by the longest
vocabulary matches, found by an Aho-Corasick automaton over its bytes written as
Latin-1 characters. A cover is the BPE result exactly when every two neighbouring
tokens also come out of merging their joint bytes, so the search only asks that
question of neighbours, remembers the answers, and steps back to a shorter match
where the answer is no. Each match is tried once, so time is linear in the text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern published with the GPT-2 vocabulary.
GPT2_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts handled at once. A whole batch of texts, ids and decoded bytes would be held several times over.
TEXTS_AT_ONCE = 250
#: Entries that a worker remembers of pieces and of token pairs before it starts afresh.
REMEMBERED = 1 << 18


def token_bytes(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def joined_tokens(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class BytePairCodec:
    """Encodes and decodes with one vocabulary of {token bytes: rank}."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = GPT2_PATTERN):
        self._ranks = ranks
        self._bytes = token_bytes(ranks)
        self._split = regex.compile(pattern).findall
        self._fits: dict[tuple[int | None, int], bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._shorter = {
            rank: next((ranks[token[:size]] for size in range(len(token) - 1, 0, -1) if token[:size] in ranks), None)
            for token, rank in ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self._automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """The packed ids of a text. Strings of special tokens are ordinary text."""
        known, out = self._pieces, []
        for piece in self._split(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return joined_tokens(ids, self._bytes)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if (whole := self._ranks.get(piece)) is not None:
            return [whole]
        options: list[int | None] = [None] * len(piece)  # by first byte: the longest match that is still to be tried
        for end, (token, size) in self._automaton.iter(piece.decode("latin-1")):
            options[end - size + 1] = token  # matches come by their end, so the longest is the last
        tokens: list[int] = []
        before, at, fits = None, 0, self._fits
        while at < len(piece):
            token = options[at]
            while token is not None:
                options[at] = self._shorter[token]
                if fits.get((before, token)) or (before, token) not in fits and self._neighbours(before, token):
                    break
                token = options[at]
            if token is not None:
                tokens.append(token)
                at += self._sizes[token]
            elif tokens:  # only one valid cover reaches a position, so this one is closed for good
                at -= self._sizes[tokens.pop()]
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[at]}")
            before = tokens[-1] if tokens else None
        return tokens

    def _neighbours(self, left: int | None, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives these tokens again."""
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        pair = [self._bytes[right]] if left is None else [self._bytes[left], self._bytes[right]]
        fits = self._fits[left, right] = self._merge(b"".join(pair)) == pair
        return fits

    def _merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: joins the neighbours of lowest rank, the leftmost first, until none can be joined."""
        known, never = self._ranks.get, len(self._ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [known(data[i : i + 2], never) for i in range(len(data) - 1)]  # the rank of each part joined with the next
        while joined and (lowest := min(joined)) < never:
            at = joined.index(lowest)
            parts[at] += parts.pop(at + 1)
            del joined[at]
            if at:
                joined[at - 1] = known(parts[at - 1] + parts[at], never)
            if at < len(joined):
                joined[at] = known(parts[at] + parts[at + 1], never)
        return parts


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line of base64 token bytes and rank for each token."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def share_ranks(spark: SparkSession, path: str) -> Broadcast[dict[bytes, int]]:
    """Reads the rank file where the job starts and ships it; its size is that of the vocabulary."""
    return spark.sparkContext.broadcast(read_ranks(path))


_codecs: dict[tuple[int, str], BytePairCodec] = {}


def _parts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for array in arrays:
        for start in range(0, len(array), TEXTS_AT_ONCE):
            yield array.slice(start, TEXTS_AT_ONCE)


def _codec(ranks: Broadcast[dict[bytes, int]], pattern: str) -> BytePairCodec:
    """One codec for each worker process, vocabulary and pattern."""
    value = ranks.value
    key = (hash(frozenset(value.items())), pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(value, pattern)
    return _codecs[key]


def encode(
    docs: DataFrame, ranks: Broadcast[dict[bytes, int]], text: str = "text", ids: str = "ids", pattern: str = GPT2_PATTERN
) -> DataFrame:
    """Adds the packed token ids of a text column; a column that has the name already is replaced.

    A null or empty text has no ids (an empty value). Rows are encoded one by one,
    so repeated rows, ties and row order don't matter.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks, pattern)
        for texts in _parts(batches):
            yield pa.array((codec.encode(x.as_py() or "") for x in texts), pa.binary())

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(docs: DataFrame, ranks: Broadcast[dict[bytes, int]], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the bytes that packed token ids stand for; null ids give an empty value."""

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_bytes(ranks.value)  # a whole codec would take many times the memory
        for packed in _parts(batches):
            yield pa.array((joined_tokens(x.as_py() or b"", tokens) for x in packed), pa.binary())

    return docs.withColumn(decoded, bytes_of(F.col(ids)))


def token_digests(docs: DataFrame, ranks: Broadcast[dict[bytes, int]]) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the packed ids and of the bytes they decode to."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
