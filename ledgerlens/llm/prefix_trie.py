"""The trie of conversation openings, found by peeling turns from the end.

Conversations that begin with the same turns share the nodes for them, which
tells how many tokens training on a shared prefix saves.  Peeling starts at the
greatest depth: conversations that end there become nodes, with their equals
merged.  The last turn is stripped, the shortened nodes are grouped again, now
with the conversations that end one turn earlier, and so on up to the root.
Every node is complete, with the sums of its subtree, when its depth is done.

Spark orders the conversations by their turns and partitions them by range, so
that nearly every node lies within one task.  Only openings shared with the
neighbouring ranges survive a task unfinished: at most the first and the last
conversation's, however popular an opening or a whole conversation is.  These
few are peeled once more together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import arrow_schema_of, shuffle_partitions
from ledgerlens.session import materialize, ship_package

# What separates words when the tokens of a turn are counted.
WORD = r"[^\x20\x09-\x0D]+"
# Conversations peeled at once.
BLOCK = 4_000
ROOT = b""

# A node's row; survivors of a range have no parent's conv_id and no ends yet.
NODE = ("key binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string, words long, finished boolean, ends string")


class Node:
    """One opening: what is known of its conversations and finished children."""

    __slots__ = ("key", "parent", "depth", "words", "conv_id", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key: bytes, parent: bytes | None, depth: int, words: int):
        self.key, self.parent, self.depth, self.words = key, parent, depth, words
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[str] = []
        self.waiting: list[dict] = []  # finished children that lack this node's conv_id

    def add(self, conv_id: int | None, convs: int, children: int, leaves: int, saved: int) -> None:
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def row(self, finished: bool) -> dict:
        return {"key": self.key, "parent": self.parent, "conv_id": self.conv_id, "depth": self.depth,
                "parent_conv_id": None, "n_convs": self.convs, "n_children": self.children, "n_leaves": self.leaves,
                "saved_tokens": self.saved, "words": self.words, "finished": finished, "ends": None, "ends_sha256": None}


def opening_keys(turns: list[bytes]) -> list[bytes]:
    """A digest for each opening of a conversation, from the root to the whole."""
    digest, keys = hashlib.md5(), [ROOT]
    for turn in turns:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def peel(levels: dict[int, dict[bytes, Node]], words_of: dict[bytes, tuple[bytes | None, int]],
         unfinished: set[bytes]) -> Iterator[dict]:
    """Strip turn after turn from ``levels`` (depth to nodes by key).

    ``words_of`` gives the parent and the last turn's words of every opening.
    Yields the finished nodes; those in ``unfinished`` stay in ``levels``, with
    what their finished children added, and are not merged into their parents.
    """
    for depth in range(max(levels, default=-1), -1, -1):
        nodes = levels.get(depth, {})
        for key in [k for k in nodes if k not in unfinished]:
            node = nodes.pop(key)
            leaves = node.leaves if node.children else 1
            saved = node.saved + (node.convs - 1) * node.words
            row = node.row(True) | {"n_leaves": leaves, "saved_tokens": saved,
                                    "ends_sha256": hashlib.sha256(",".join(node.ends).encode()).hexdigest()}
            for child in node.waiting:
                yield child | {"parent": None, "parent_conv_id": node.conv_id}
            if node.parent is None:
                yield row
                continue
            above = levels.setdefault(depth - 1, {})
            if node.parent not in above:
                above[node.parent] = Node(node.parent, *_place(node.parent, depth - 1, words_of))
            above[node.parent].add(node.conv_id, node.convs, 1, leaves, saved)
            above[node.parent].waiting.append(row)
        for node in nodes.values():  # their conv_id is known only later
            yield from node.waiting
            node.waiting = []


def _place(key: bytes, depth: int, words_of: dict) -> tuple[bytes | None, int, int]:
    parent, words = words_of[key]
    return parent, depth, words


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Peel one range of ordered conversations, a block at a time.

    The openings of the range's first conversation may have begun in an earlier
    range, and those of the latest one may go on.
    """
    levels: dict[int, dict[bytes, Node]] = {}
    words_of: dict[bytes, tuple[bytes | None, int]] = {}
    first: list[bytes] | None = None
    last: list[bytes] = []
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            for conv_id, turns, words in zip(part.column("conv_id").to_pylist(), part.column("turns").to_pylist(),
                                             part.column("words").to_pylist()):
                last = opening_keys(turns)
                first = first or last
                for depth in range(len(turns), -1, -1):
                    if last[depth] in words_of:
                        break
                    words_of[last[depth]] = (last[depth - 1], words[depth - 1]) if depth else (None, 0)
                end = levels.setdefault(len(turns), {})
                if last[-1] not in end:
                    end[last[-1]] = Node(last[-1], *_place(last[-1], len(turns), words_of))
                end[last[-1]].add(conv_id, 1, 0, 0, 0)
                end[last[-1]].ends.append(str(conv_id))
            open_keys = {*first, *last}
            yield list(peel(levels, words_of, open_keys))
            words_of = {key: words_of[key] for key in open_keys}
            for depth, key in enumerate(last):  # even an opening without news is needed above its children
                levels.setdefault(depth, {}).setdefault(key, Node(key, *_place(key, depth, words_of)))
            for nodes in levels.values():
                for node in nodes.values():
                    node.ends = [",".join(node.ends)] if node.ends else []
    if first:
        for depth, key in enumerate(first):
            levels.setdefault(depth, {}).setdefault(key, Node(key, *_place(key, depth, words_of)))
    for nodes in levels.values():
        yield [node.row(False) | {"ends": node.ends[0] if node.ends else None} for node in nodes.values()]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Peel what survived the ranges; their ends are hashed elsewhere."""
    levels: dict[int, dict[bytes, Node]] = {}
    words_of = {}
    for batch in batches:
        for row in batch.to_pylist():
            words_of[row["key"]] = row["parent"], row["words"]
            node = levels.setdefault(row["depth"], {}).setdefault(
                row["key"], Node(row["key"], row["parent"], row["depth"], row["words"]))
            node.add(row["conv_id"], row["n_convs"], row["n_children"], row["n_leaves"], row["saved_tokens"])
    yield list(peel(levels, words_of, set()))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """SHA-256 of each node's ends, read in order without holding them all."""
    key, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if digest:
                    yield [{"key": key, "ends_sha256": digest.hexdigest()}]
                key, digest = row["key"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ends"].encode())
    if digest:
        yield [{"key": key, "ends_sha256": digest.hexdigest()}]


def _in_tasks(df: DataFrame, fn, ddl: str) -> DataFrame:
    """Run ``fn`` over each partition; it yields lists of rows."""
    ship_package(df.sparkSession)
    schema = T.StructType.fromDDL(ddl)
    arrow = arrow_schema_of(schema)

    def run(batches):
        for rows in fn(batches):
            for start in range(0, len(rows), BLOCK):
                yield pa.RecordBatch.from_pylist(rows[start:start + BLOCK], schema=arrow)

    return df.mapInArrow(run, schema)


def ordered_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation: conv_id, its turns' digests in order, and their words.

    Only 16 bytes and a count for each turn are brought together, never its text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"),
                    F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    # collect_list leaves out the null turn that stands for the conversation itself
    together = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return together.select(
        "conv_id", F.col("turns.digest").alias("turns"), F.col("turns.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name, by
    conv_id, further conversations that have no turns.  An opening is a sequence
    of first turns, compared by role and text; the root is the empty one.

    Returns conv_id (the smallest of the conversations that begin so), depth (its
    turns), parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (openings without continuation in its subtree, itself included),
    saved_tokens (over the subtree, the words of each last turn times the
    conversations beyond the first) and ends_sha256 (digest of the ids of the
    conversations that end there, ascending, joined by commas).

    Turns are ordered by turn, nulls first; equal ones by role, then by a digest
    of the text, and a repeated row is a turn of its own.  A null role or text
    counts as empty.  Rows without conv_id take no part, other columns are
    ignored, and no conversations give no rows.
    """
    spark = turns.sparkSession
    openings = ordered_turns(turns, conversations)
    peeled = materialize(_in_tasks(
        openings.repartitionByRange(shuffle_partitions(spark), "turns", "conv_id").sortWithinPartitions("turns", "conv_id"),
        _peel_range, NODE), "openings")
    survivors = peeled.where("not finished")
    # Bounded by twice the number of ranges times the turns of a conversation.
    shared = materialize(_in_tasks(survivors.drop("ends").coalesce(1), _finish, NODE), "shared-openings")
    first_end = F.substring_index("ends", ",", 1).cast("long")
    digests = _in_tasks(
        survivors.where("ends is not null").select("key", "ends").repartition("key").sortWithinPartitions("key", first_end),
        _digest_ends, "key binary, ends_sha256 string")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nothing = hashlib.sha256().hexdigest()
    upper = shared.drop("ends_sha256").join(digests, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))
    parents = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    inner = peeled.where("finished and parent is null")
    below_shared = peeled.where("finished").join(parents, "parent").withColumn("parent_conv_id", F.col("above"))
    return upper.select(columns).unionByName(inner.select(columns)).unionByName(below_shared.select(columns))
