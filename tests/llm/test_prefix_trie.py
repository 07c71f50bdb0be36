"""The trie of openings against a plain one built from all prefixes."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from ledgerlens.llm import prefix_trie as trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [leaf for leaf in below if not any(len(o) == len(leaf) + 1 and o[:-1] == leaf for o in below)]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(o) == len(node) + 1 for o in below), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, conversations, **changes):
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(frame, ids).select(*COLUMNS).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_trie(spark, seed):
    rnd = random.Random(seed)
    turns = [("user", "one two"), ("assistant", "one two"), ("user", " three\n"), ("user", "")]
    conversations = {rnd.randrange(10**6): [rnd.choice(turns) for _ in range(rnd.choice([0, 1, 2, 3, 5, 9]))]
                     for _ in range(300)}
    copied = [("user", "a very common conversation"), ("assistant", "yes"), ("user", "bye")]
    conversations |= {10**7 + i: copied for i in range(200)}  # spans several ranges
    conversations |= {2 * 10**7 + i: copied + [("user", str(i))] for i in range(50)}
    assert found(spark, conversations) == plain_trie(conversations)


def test_blocks_within_a_range_are_joined():
    """One range gives the same nodes when it arrives in small batches."""
    rnd = random.Random(5)
    openings = sorted(([rnd.choice([b"a", b"b"]) for _ in range(rnd.randrange(6))], i) for i in range(40))
    batch = pa.record_batch({
        "conv_id": [i for _, i in openings],
        "turns": pa.array([turns for turns, _ in openings], pa.list_(pa.binary())),
        "words": pa.array([[1] * len(turns) for turns, _ in openings], pa.list_(pa.int64()))})

    def nodes(batches):
        rows = [r for rows in trie._peel_range(iter(batches)) for r in rows]
        return sorted((r["depth"], r["key"], r["conv_id"], r["n_convs"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"])
                      for r in rows if r["finished"])

    assert nodes([batch]) == nodes([batch.slice(i, 3) for i in range(0, 40, 3)])


def test_very_long_conversation_and_text(spark):
    turns = [("user", f"turn {i}") for i in range(3000)]
    conversations = {1: turns, 2: turns[:2999], 3: [("user", "word " * 200_000)], 4: [("user", "word " * 200_000)]}
    rows = {(r[0], r[1]): r for r in found(spark, conversations)}
    assert len(rows) == 3002 and rows[1, 3000][3] == 1 and rows[3, 1][6] == 200_000
    assert rows[1, 0][3:7] == (4, 2, 2, 200_000 + 2 * 2999)


def test_nulls_ties_repeats_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "first"),
            (2, 6, "", ""), (None, 0, "user", "lost")]
    got = {tuple(r)[:6] for r in trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 0, None, 2, 1, 1), (1, 1, 1, 2, 1, 1), (1, 2, 1, 2, 1, 1), (1, 3, 1, 1, 0, 1)}
    nothing = spark.createDataFrame([], schema)
    assert trie.prefix_trie(nothing).count() == 0
    only_root = trie.prefix_trie(nothing, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only_root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
