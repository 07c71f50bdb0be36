"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of whole documents, end to end, in blocks of up to 4,096
ids.  A block stores its smallest id, the ids less that minimum packed at the
bit width that nearly all of them need, and a list of exceptions (position and
value) for the rest.  An index gives where each block starts.

Layout, little-endian:

    magic b"PFR1" | documents u32 | ids u64 | blocks u32
    document ids i64[documents] | null flags u8[documents] | lengths u64[documents]
    block starts u64[blocks + 1], from the first block's first byte
    blocks: minimum u32 | width u8 | exceptions u16 | packed ids
            | positions u16[exceptions] | values u32[exceptions]

Tasks write the files; a Parquet manifest lists those of the tasks that Spark
committed, so a retried or duplicated task leaves at most an unlisted file.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import (ROWS_PER_BATCH, read_table, shuffle_partitions, texts_of,
                                   tokenizer_file, worker_copy)
from ledgerlens.llm.tokens import ByteLevelEncoder
from ledgerlens.session import new_work_path, ship_package

BLOCK = 4096
MAX_WIDTH = 16
IDS_PER_FILE = 2_000_000
# Share of a block's ids that must fit the packed width.
PACKED_SHARE = 0.9

_HEAD = struct.Struct("<4sIQI")
_BLOCK_HEAD = struct.Struct("<IBH")


def _pack(values: np.ndarray, width: int) -> bytes:
    """Pack values below 2**width; eight of them take ``width`` bytes."""
    lanes = np.zeros((-(-len(values) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(values)] = values
    shifts = np.arange(4, dtype=np.uint64) * np.uint64(width)
    low, high = ((part << shifts).sum(axis=1, dtype=np.uint64) for part in (lanes[:, :4], lanes[:, 4:]))
    words = np.stack([low, high], axis=1)
    if width < MAX_WIDTH:
        words[:, 0] |= high << np.uint64(4 * width)
        words[:, 1] = high >> np.uint64(64 - 4 * width) if width else 0
    return words.view(np.uint8)[:, :width].tobytes()


def _unpack(data: bytes, width: int, count: int) -> np.ndarray:
    groups = -(-count // 8)
    raw = np.zeros((groups, 16), np.uint8)
    raw[:, :width] = np.frombuffer(data, np.uint8).reshape(groups, width)
    words = raw.view(np.uint64)
    low, high = words[:, 0], words[:, 1]
    if 0 < width < MAX_WIDTH:
        high = low >> np.uint64(4 * width) | high << np.uint64(64 - 4 * width)
    shifts = np.arange(4, dtype=np.uint64) * np.uint64(width)
    mask = np.uint64((1 << width) - 1)
    lanes = np.concatenate([low[:, None] >> shifts & mask, high[:, None] >> shifts & mask], axis=1)
    return lanes.reshape(-1)[:count]


def encode_block(ids: np.ndarray) -> bytes:
    """One block of 1 to 4,096 unsigned 32-bit ids."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype(np.uint64)
    nearly_all = np.partition(rest, k := int(PACKED_SHARE * (len(rest) - 1)))[k]
    width = min(int(nearly_all).bit_length(), MAX_WIDTH)
    outside = np.flatnonzero(rest >> np.uint64(width))
    values = rest[outside].astype("<u4")
    rest[outside] = 0
    return (_BLOCK_HEAD.pack(least, width, len(outside)) + _pack(rest, width)
            + outside.astype("<u2").tobytes() + values.tobytes())


def decode_block(data: bytes, count: int) -> np.ndarray:
    least, width, n = _BLOCK_HEAD.unpack_from(data)
    at = _BLOCK_HEAD.size + -(-count // 8) * width
    ids = _unpack(data[_BLOCK_HEAD.size:at], width, count)
    ids[np.frombuffer(data, "<u2", n, at)] = np.frombuffer(data, "<u4", n, at + 2 * n)
    return (ids + np.uint64(least)).astype("<u4")


def encode_file(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """A file's bytes from its documents' ids (little-endian unsigned 32-bit)."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    blocks = [encode_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return b"".join([
        _HEAD.pack(b"PFR1", len(documents), len(ids), len(blocks)),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is None for d in doc_ids], np.uint8).tobytes(),
        np.array([len(d) // 4 for d in documents], "<u8").tobytes(),
        np.cumsum([0, *map(len, blocks)]).astype("<u8").tobytes(), *blocks])


def decode_file(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order: document id and token ids."""
    magic, n_docs, n_ids, n_blocks = _HEAD.unpack_from(data)
    if magic != b"PFR1":
        raise ValueError("not a token file")
    at = _HEAD.size
    doc_ids, at = np.frombuffer(data, "<i8", n_docs, at), at + 8 * n_docs
    missing, at = np.frombuffer(data, np.uint8, n_docs, at), at + n_docs
    lengths, at = np.frombuffer(data, "<u8", n_docs, at), at + 8 * n_docs
    starts, at = np.frombuffer(data, "<u8", n_blocks + 1, at), at + 8 * (n_blocks + 1)
    ids = np.empty(n_ids, "<u4")
    for k, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        count = min(BLOCK, n_ids - k * BLOCK)
        ids[k * BLOCK:k * BLOCK + count] = decode_block(data[at + start:at + end], count)
    position = 0
    for doc_id, null, length in zip(doc_ids.tolist(), missing.tolist(), lengths.tolist()):
        yield None if null else doc_id, ids[position:position + length]
        position += length


def _file_system(path: str):
    """The Arrow file system of a path or URI, and the path within it."""
    from pyarrow import fs
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, tokenizer: bytes, end_id: int, path: str) -> None:
    """Write every document's ids, then ``end_id``, in ascending ``doc_id`` order.

    Files go to ``path``/files and their list to ``path``/manifest; ``path``
    must be shared storage that all executors reach.  Null and empty texts
    give the end id alone, null document ids come first, repeated rows stay,
    and other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        encoder = worker_copy(ByteLevelEncoder, shared.value)
        part, number, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0
        files, folder = _file_system(f"{path}/files")
        files.create_dir(folder, recursive=True)

        def flush():
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.pfr"
            with files.open_output_stream(f"{folder}/{name}") as out:
                out.write(encode_file(doc_ids, held))
            return pa.RecordBatch.from_pydict({
                "part": [part], "number": [number], "file": [name],
                "n_documents": [len(held)], "n_ids": [size]})

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch))):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= IDS_PER_FILE:
                    yield flush()
                    number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield flush()

    (docs.select("doc_id", "text")
     .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "part long, number long, file string, n_documents long, n_ids long")
     .write.parquet(f"{path}/manifest"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids before it), ids (binary)."""
    ship_package(spark)
    files = spark.read.parquet(f"{path}/manifest")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    placed = (files.withColumn("within", before(Window.partitionBy("part").orderBy("number")))
              .join(parts, "part")
              .select("file", (F.col("part_start") + F.col("within")).alias("start")))

    def read(batches):
        store, folder = _file_system(f"{path}/files")
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{folder}/{name}") as source:
                    documents = decode_file(source.read())
                rows = {"doc_id": [], "start": [], "ids": []}
                for doc_id, ids in documents:
                    rows["doc_id"].append(doc_id)
                    rows["start"].append(start)
                    rows["ids"].append(ids.tobytes())
                    start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["start"], pa.int64()),
                     pa.array(rows["ids"], pa.binary())], names=list(rows))

    return (placed.repartition(shuffle_partitions(spark), "file")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to token files and describes them as read back."""
    path = new_work_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"),
                      tokenizer_file("byte_bpe_50k.json"), end_id=0, path=path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
