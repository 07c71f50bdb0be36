"""The similarity join against brute force over all pairs."""

import itertools
import random

from ledgerlens.llm import near_duplicates as near


def grams(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs, threshold=0.8):
    """Links and groups by comparing all pairs."""
    sets = {i: grams(t or "") for i, t in docs}
    links = {i: set() for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) and sets[b]:
            links[a].add(b)
            links[b].add(a)
    group = {}
    for i in sorted(sets):
        todo = [] if i in group else [i]
        while todo:
            if (at := todo.pop()) not in group:
                group[at] = i
                todo += links[at]
    return {i: (group[i], len(links[i])) for i in sets}


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 20)  # splits large buckets
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(30, 200))]
        for _ in range(rng.choice([1, 2, 30])):
            words = list(words)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(words))
    texts += texts[:3] + [None, "", "  ", "two words", "Two  words", "long one " * 30_000]
    docs = list(enumerate(texts))
    got = near.duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.group_id, r.n_links) for r in got} == brute_force(docs)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g", "x"), (1, "a b c d e f g", "y"), (2, "other text", "z"), (4, None, "n"), (5, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, values string")
    kept = near.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5] and kept.columns == docs.columns
    assert near.without_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    text, other = "one two three four five six seven", "quite another text of more than five words"
    rows = [(1, text), (1, text), (None, text), (None, other), (None, other), (1, "a third text"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (None, other), (1, "a third text"), (None, None), (None, "")], key=str)
    groups = near.duplicate_groups(docs).collect()
    assert sorted(r.n_links for r in groups) == [0, 0, 0, 1, 1, 2, 2, 2]
    assert all(r.class_id is not None and r.group_id is not None for r in groups)
