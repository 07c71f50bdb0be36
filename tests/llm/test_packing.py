"""Packing plans and packed documents against the rules they must keep."""

import zlib
from collections import Counter

import numpy as np

from ledgerlens.llm import packing
from ledgerlens.llm.common import tokenizer_file


def check_plan(lengths, capacity):
    runs, sequences = packing.plan_sequences(dict(Counter(lengths)), capacity)
    filled = np.zeros(sequences, int)
    by_length = {n: sorted((r[1], r[2]) for r in runs if r[0] == n) for n in set(lengths)}
    for length, count in Counter(lengths).items():
        starts = by_length[length] + [(count, 0)]
        assert starts[0][0] == 0
        for (rank, first), (end, _) in zip(starts, starts[1:]):
            np.add.at(filled, np.arange(first, first + end - rank), length)
    assert sequences == 0 or (filled.min() > 0 and filled.max() <= capacity)
    assert filled.sum() == sum(lengths)
    return sequences


def test_plans_are_valid_and_tight():
    rng = np.random.default_rng(2)
    assert check_plan([], 64) == 0
    assert check_plan([64, 64, 1], 64) == 3
    assert check_plan([33] * 10 + [31] * 10, 64) == 10
    for n in (1, 7, 400, 20_000):
        lengths = np.clip(rng.lognormal(6, 1.2, n), 1, 4096).astype(int).tolist()
        assert check_plan(lengths, 4096) <= -(-sum(lengths) // 4096) * 1.01 + 1


def test_knapsack_finds_the_best_combination():
    prices = np.array([0.0, 3.0, 5.0, 6.5])
    counts = packing.best_combination(prices, 7)
    assert (counts * np.arange(1, 5)).sum() <= 7 and counts @ prices == 11.5


def test_packed_documents_hold_all_tokens(spark, data_root):
    from tokenizers import Tokenizer
    tokenizer = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(tokenizer.decode())
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "long text " * 9000), (-4, "twin"), (-4, "twin")],
                              "doc_id long, text string"))
    rows = packing.pack_documents(docs, tokenizer).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 4096
    for doc in docs.where("doc_id <> -4").collect():
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted(by_doc[doc.doc_id], key=lambda r: r.piece)
        assert [(p.start, p.ids_crc32) for p in pieces] == [
            (i, zlib.crc32(ids[i:i + 4096].tobytes())) for i in range(0, len(ids), 4096)]
    assert len(by_doc[-4]) == 2
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_sequences_are_joined_in_order_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(i, "some words " * i) for i in range(1, 30)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, 64)
    packed = packing.pack(pieces, 64).cache()
    whole = {r.sequence_id: r for r in packing.packed_sequences(packed).collect()}
    for r in packed.collect():
        assert bytes(whole[r.sequence_id].ids)[4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids)
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_the_last_stage_of_the_pipeline_holds_the_training_sequences(spark):
    import corpus_pipeline
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    texts = {1: "some words", 2: "long text " * 5000, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {i: {} for i in texts}
    for r in dict(corpus_pipeline.STAGES)["packing"](spark, docs, "").collect():
        ids = np.frombuffer(bytes(r.ids), "<u4")
        assert len(ids) == r.length <= 4096
        for p in r.pieces:
            found[p.doc_id][p.start] = ids[p.offset:p.offset + p.length].tolist()
    for i, text in texts.items():
        assert sum((found[i][at] for at in sorted(found[i])), []) == library.encode(
            text or "", add_special_tokens=False).ids + [1]
