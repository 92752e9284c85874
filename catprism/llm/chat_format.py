"""Turns reply trees into formatted conversations with a loss mask.

Messages point to the message they answer. Every path from a root to a leaf is a
possible conversation. Paths are found by self-joins that double the distance
climbed each time, so a chain of n replies takes log2(n) rounds. Branches are ranked
by the mean score of their messages, and the best ones of each tree are formatted.

The template writes each turn as ``<|role|>``, a line break, the text and ``</s>``
with a line break. Control strings inside roles and texts are broken by a backslash
after their first character, and a backslash is doubled, so the output holds
control strings only where the template put them and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catprism.sources.tables import kept

#: Strings that chat models read as control tokens; none may survive inside a text.
CONTROL = ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_UNSAFE = re.compile(r"\\|" + "|".join(re.escape(x[0]) + "(?=" + re.escape(x[1:]) + ")" for x in CONTROL))
_ESCAPED = re.compile(r"(.)\\", re.DOTALL)
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)


def escape(text: str | None) -> str:
    """The text with every control string broken; null counts as empty."""
    return _UNSAFE.sub(r"\g<0>\\", text or "")


def unescape(text: str) -> str:
    """Undoes ``escape``: each escaped character is followed by one backslash."""
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str | None, str | None]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation of (role, text) pairs, and the spans of the texts that a model should learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role)}|>\n", escape(text)
        at += len(head)
        if role == learned:
            spans.append((at, at + len(body)))
        parts += head, body, "</s>\n"
        at += len(body) + 5
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: at and leaf (structs of tree_id and message_id) and height above the leaf.

    A message whose parent is null or missing is a root. Replies that lead in a
    circle have no root, so they are on no path.
    """
    nodes = messages.select(
        F.struct("tree_id", "message_id").alias("at"),
        F.when(F.col("parent_id").isNotNull(), F.struct("tree_id", F.col("parent_id").alias("message_id"))).alias("up"),
    )
    jump = kept(nodes.join(nodes.select(F.col("at").alias("up")).distinct(), "up", "left_semi"), "replies")
    leaves = nodes.join(jump.select(F.col("up").alias("at")).distinct(), "at", "left_anti")
    paths = leaves.select("at", F.col("at").alias("leaf"), F.lit(0).cast("long").alias("height"))
    roots = nodes.select("at").join(jump.select("at"), "at", "left_anti")
    longest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 1
    steps = [1 << k for k in range((longest - 1).bit_length())]
    for step in steps:
        # 'jump' leads 'step' replies up, and 'paths' holds all heights below 'step'.
        higher = paths.join(jump, "at").select(F.col("up").alias("at"), "leaf", (F.col("height") + step).alias("height"))
        paths = kept(paths.unionByName(higher), "paths")
        if step != steps[-1]:
            jump = kept(jump.join(jump.select(F.col("at").alias("up"), F.col("up").alias("next")), "up").select("at", F.col("next").alias("up")), "jumps")
    return paths.join(paths.join(roots, "at", "left_semi").select("leaf"), "leaf", "left_semi")


def format_conversations(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """The ``branches`` best conversations of each tree.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; other
    columns aren't read. Returns tree_id, leaf_id, rank (from 1), score, formatted and
    loss_spans (start and end in characters of the texts of role ``learned``). Ties in
    the mean score go to the smaller leaf identifier. Null scores count as 0, null
    roles and texts as empty. Of rows that repeat a message identifier within a tree,
    the smallest by parent, role, text and score counts.
    """
    rows = messages.select("tree_id", "message_id", "parent_id", "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    unique = rows.groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m"))
    unique = kept(unique.select("tree_id", "message_id", "m.*"), "messages")
    paths = reply_paths(unique)
    said = unique.select(F.struct("tree_id", "message_id").alias("at"), "role", "text", "score")
    branch = Window.partitionBy("leaf.tree_id").orderBy(F.desc("score"), "leaf.message_id")
    chosen = (
        paths.join(said.select("at", "score"), "at")
        .groupBy("leaf")
        .agg(F.avg("score").alias("score"))
        .withColumn("rank", F.row_number().over(branch))
        .where(F.col("rank") <= branches)
    )

    @F.arrow_udf("formatted string, loss_spans array<struct<start:bigint,end:bigint>>")
    def formatted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for turns in batches:
            done = (format_turns([(t["role"], t["text"]) for t in conversation.as_py()], learned) for conversation in turns)
            yield pa.array([{"formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]} for text, spans in done], kind)

    turns = F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("order"), "role", "text")))
    return (
        paths.join(chosen, "leaf")
        .join(said.drop("score"), "at")
        .groupBy("leaf", "rank", "score")
        .agg(turns.alias("turns"))
        .select("leaf.tree_id", F.col("leaf.message_id").alias("leaf_id"), "rank", "score", formatted("turns").alias("done"))
        .select("tree_id", "leaf_id", "rank", "score", "done.*")
    )


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Messages of a table of turns (conv_id, turn, role, text), each answering the turn before it.

    Rows with the same turn follow one another by role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return rows.select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and describes what their formatted text says when it is read back.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every
    turn), loss_chars and loss_sha256 (the unescaped text under the loss mask) and
    formatted_chars.
    """
    kinds = {"n_turns": "bigint", "turns_sha256": "string", "loss_chars": "bigint", "loss_sha256": "string", "formatted_chars": "bigint"}

    @F.arrow_udf(", ".join(f"{k} {v}" for k, v in kinds.items()))
    def digests(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for texts, masks in batches:
            rows = []
            for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
                turns = read_turns(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in mask)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append(dict(zip(kinds, (len(turns), sha(said), len(loss), sha(loss), len(text)))))
            yield pa.array(rows, pa.struct([(k, pa.int64() if v == "bigint" else pa.string()) for k, v in kinds.items()]))

    done = format_conversations(linear_replies(conversations))
    return done.select(F.col("tree_id").alias("conv_id"), digests("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")
