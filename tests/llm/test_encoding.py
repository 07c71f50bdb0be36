"""Encoders against the libraries they must agree with, and exact round trips."""

import base64
import hashlib
import os

import numpy as np
import pytest

from ledgerlens.llm import byte_pairs, token_files, tokens
from ledgerlens.llm.common import tokenizer_file

# Made-up texts with unusual white space, marks, scripts and special strings.
TEXTS = ["", " ", "  ", "a  b", "a   b ", " \n a", "\n\t\tb c", "a\n\tb", "é́ x", "it's I'S we'll",
         "<|endoftext|> x <|startoftext|>", "x\x1cy \x1c z", "12 345, a1b2", "İ ΣΑΣ ΟΔΟΣ. x",
         "a\r\nb \r\n c", "\0 a b", "漢字 かな 😀 x", "a\xa0 b", "a \xa0b", "ab\n\tc d", "a\n\n\nb",
         "word.\nThe", "\n", "a b", "thththandandand" * 40, "!!!??..,,", "One. Two!!\nThree | four"]


@pytest.mark.parametrize("encoder, name", [(tokens.ByteLevelEncoder, "byte_bpe_50k.json"),
                                           (tokens.WordEndEncoder, "word_bpe_49k.json")])
def test_chunked_encoding_equals_the_library(encoder, name):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.encode_special_tokens = True
    expected = [np.asarray(e.ids, "<u4").tobytes()
                for e in library.encode_batch(TEXTS, add_special_tokens=False)]
    chunked = encoder(tokenizer_file(name))
    assert chunked.encode(TEXTS) == expected
    assert [chunked.encode([t])[0] for t in TEXTS] == expected


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_byte_pairs_equal_tiktoken_and_decode_back(codec):
    import tiktoken
    ranks = {base64.b64decode(a): int(b) for a, b in map(
        bytes.split, tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    encoded = codec.encode(TEXTS)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [library.encode_ordinary(t) for t in TEXTS]
    assert [codec.decode(e).decode() for e in encoded] == TEXTS


def test_linear_walk_equals_merging_on_random_bytes(codec):
    rng = np.random.default_rng(5)
    for size in rng.integers(1, 40, 400):
        piece = bytes(rng.choice(np.frombuffer(b"theandrion \xc3\xa9\xff", np.uint8), size))
        if piece not in codec.ranks:
            assert codec.encode_piece(piece) == codec.merge(piece)


def test_encoding_whole_tables_with_nulls_and_repeated_rows(spark):
    rows = [(1, "Some text.", "x"), (1, "Some text.", "x"), (2, None, None), (None, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in got) == [
        (0, b""), (1, b"Some text."), (1, b"Some text."), (2, b"")]
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("ids", [
    [7], [0, 2**32 - 1], [5] * 4096, list(range(4096)), [50_000] * 100 + [3], [1, 70_000, 2, 9]])
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert token_files.decode_block(token_files.encode_block(ids), len(ids)).tolist() == ids.tolist()


def test_blocks_of_every_width_round_trip():
    rng = np.random.default_rng(3)
    for width in range(1, 33):
        ids = rng.integers(0, 2**width, rng.integers(1, 4097), dtype=np.uint64).astype("<u4")
        assert (token_files.decode_block(token_files.encode_block(ids), len(ids)) == ids).all()


def test_files_hold_documents_in_order(spark, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    rows = [(i, f"Text number {i}, " * (i % 7), i) for i in range(300, 0, -1)] + [(301, None, 1), (None, "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(5)
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 0, str(tmp_path / "t"))
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: r[0] or 0), strict=True):
        ids = library.encode(text or "").ids + [0]
        assert (row.doc_id, row.start) == (doc_id, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_an_empty_table_gives_an_empty_token_folder(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 0, str(tmp_path / "t"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_digest_queries_cover_every_document(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = byte_pairs.encoding_digests(spark, data_dir).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        i: hashlib.sha256(t.encode()).hexdigest() for i, t in docs.items()}
    files = token_files.token_file_digests(spark, data_dir).orderBy("doc_id").collect()
    assert [r.doc_id for r in files] == sorted(docs)
    assert [r.start for r in files][1:] == list(np.cumsum([r.n_tokens for r in files])[:-1])
