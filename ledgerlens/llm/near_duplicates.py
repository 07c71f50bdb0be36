"""Similarity join of documents on the Jaccard index of their word five-grams.

Documents with the same five-grams form a class, and one of each class stands
for it.  Candidates are classes that agree in a band of MinHash values.  A pair
is compared some values at a time and dropped as soon as the probability that
it reaches the threshold, given the matches so far, falls below a tolerance.
What is left is verified exactly on the whole sets of five-grams.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, set_aside, shuffle_partitions, texts_of
from ledgerlens.session import materialize, ship_package

WORDS = 5
THRESHOLD = 0.8
# 32 bands of 4 values miss a pair at the threshold once in 20 million.
BANDS, BAND_VALUES = 32, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-4
# Members of one bucket, and five-grams of their texts, that a task compares at
# once; larger buckets are split, and every two parts are compared.
BLOCK = 2048
BLOCK_GRAMS = 1_000_000
REMEMBERED = 700_000

_MIX = np.random.default_rng(20).integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOPES, _SHIFTS = np.random.default_rng(21).integers(0, 2**32, (2, VALUES), dtype=np.uint64).astype(np.uint32)
_SLOPES |= np.uint32(1)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        import xxhash
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


@functools.cache
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the text's different runs of five words, in lower case.

    A shorter text counts as one run; a text without words has none.
    """
    hashes = _word_hashes()
    if len(hashes) > REMEMBERED:
        hashes.clear()
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - WORDS + 1)
    total = np.full(count, min(len(words), WORDS), np.uint64)
    for k in range(min(WORDS, len(words))):
        total += values[k:k + count] * _MIX[k]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(total ^ total >> np.uint64(29))


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values (16 bits each) of a non-empty set of hashes."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at:at + 1024] * _SLOPES + _SHIFTS).min(axis=0), out=least)
    return ((least ^ least >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.uint16)


@functools.cache
def matches_needed(threshold: float, tolerance: float) -> np.ndarray:
    """Fewest matches after STEP, 2 * STEP, ... values that keep a pair.

    With fewer, the posterior probability (flat prior) that the similarity
    reaches the threshold is below the tolerance.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    needed = []
    for seen in range(STEP, VALUES + 1, STEP):
        for matches in range(seen + 1):
            log = matches * np.log(grid) + (seen - matches) * np.log1p(-grid)
            likely = np.exp(log - log.max())
            if likely[grid >= threshold].sum() >= tolerance * likely.sum():
                needed.append(matches)
                break
    return np.array(needed)


def surviving_pairs(signatures: np.ndarray, left: np.ndarray, right: np.ndarray,
                    threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> np.ndarray:
    """Which of the pairs (row numbers) the comparison step by step keeps."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), int)
    for step, needed in enumerate(matches_needed(threshold, tolerance)):
        part = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (signatures[left[alive], part] == signatures[right[alive], part]).sum(axis=1)
        keep = matches >= needed
        alive, matches = alive[keep], matches[keep]
    return alive


def _connect(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets that the rows left[i] and right[i] are in.

    ``root`` names the set of each row by the smallest row in it.
    """
    apart = root[left] != root[right]
    for a, b in zip(root[left[apart]].tolist(), root[right[apart]].tolist()):
        while root[a] != a:
            a = int(root[a])
        while root[b] != b:
            b = int(root[b])
        root[max(a, b)] = min(a, b)
    while (root != root[root]).any():
        root[:] = root[root]


def _signatures(table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint16).reshape(-1, VALUES)


def _by_whole_buckets(fn, batches):
    """Apply ``fn`` to tables of whole buckets, from Arrow batches sorted by bucket."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        buckets = table.column("bucket").to_numpy()
        whole = int(np.searchsorted(buckets, buckets[-1]))
        if whole:
            yield fn(table.slice(0, whole))
        held = table.slice(whole).to_batches()
    if held:
        yield fn(pa.Table.from_batches(held))


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of each key out so that every two of them meet in one bucket.

    ``blocks`` says into how many parts a key is split; each part meets itself
    and every other part (then ``cross`` holds, and only pairs across count).
    """
    return (rows.withColumn("block", F.pmod(F.xxhash64("id", *keys), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cross", F.col("other") != F.col("block"))
            .withColumn("bucket", F.xxhash64(*keys, F.least("block", "other"), F.greatest("block", "other")))
            .drop("blocks", "other"))


def _sorted_buckets(rows: DataFrame) -> DataFrame:
    return rows.repartition(shuffle_partitions(rows.sparkSession), "bucket").sortWithinPartitions("bucket")


def _candidates(threshold: float):
    """Which members of the buckets hang together by pairs that pruning keeps.

    Each member is named with one other of its set, so the rows grow with the
    members, not with their pairs.  Members known to hang together are not
    compared again.
    """
    def compare(table: pa.Table) -> pa.RecordBatch:
        bucket, band, ids, block, cross = (
            table.column(c).to_numpy() for c in ("bucket", "band", "id", "block", "cross"))
        values = _signatures(table)
        keys = values.view(np.uint64)
        rows = np.arange(len(ids))
        root, left = rows.copy(), rows
        for apart in range(1, len(ids)):
            left = left[left + apart < len(ids)]
            left = left[bucket[left] == bucket[left + apart]]
            if not len(left):
                break
            at = left[((block[left] != block[left + apart]) == cross[left]) & (root[left] != root[left + apart])]
            # A pair belongs to the first band in which it agrees.
            same = keys[at] == keys[at + apart]
            at = at[same.any(axis=1) & (same.argmax(axis=1) == band[at])]
            kept = at[surviving_pairs(values, at, at + apart, threshold)]
            if len(kept):
                _connect(root, kept, kept + apart)
        named = rows[root != rows]
        return pa.RecordBatch.from_arrays([pa.array(ids[named]), pa.array(ids[root[named]])], names=["a", "b"])

    return lambda batches: _by_whole_buckets(compare, batches)


def _verified(threshold: float):
    """Links of the members of each bucket, on their whole sets of five-grams.

    Gives for each member how many documents it is linked to, and the first
    member that it hangs together with.
    """
    def links(block, cross, values, copies, texts):
        sets = [shingles(t) for t in texts]
        sizes = np.array([len(s) for s in sets])
        different, grams = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.append(0, np.cumsum(sizes))
        present = np.zeros(len(different), np.int32)
        rows = np.arange(len(sets))
        linked, root = np.zeros(len(rows), np.int64), rows.copy()
        for row in rows[:-1]:
            others = rows[row + 1:]
            others = others[(block[others] != block[row]) == cross[row]]
            others = others[surviving_pairs(values, np.full(len(others), row), others, threshold)]
            if not len(others):
                continue
            own = grams[starts[row]:starts[row + 1]]
            present[own] = 1
            after = starts[row + 1]
            shared = np.add.reduceat(present[grams[after:]], starts[row + 1:-1] - after)[others - row - 1]
            present[own] = 0
            close = others[shared >= threshold * (sizes[row] + sizes[others] - shared)]
            linked[row] += copies[close].sum()
            linked[close] += copies[row]
            if (root[close] != root[row]).any():
                _connect(root, np.full(len(close), row), close)
        return linked, root

    def verify(table: pa.Table) -> pa.RecordBatch:
        bucket, ids, block, cross, copies = (
            table.column(c).to_numpy() for c in ("bucket", "id", "block", "cross", "copies"))
        values, texts = _signatures(table), table.column("text").to_pylist()
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(ids)]
        linked, to = np.zeros(len(ids), np.int64), ids.copy()
        for part in map(slice, edges, edges[1:]):
            linked[part], root = links(block[part], cross[part], values[part], copies[part], texts[part])
            to[part] = ids[part][root]
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(to), pa.array(linked)], names=["id", "to", "linked"])

    return lambda batches: _by_whole_buckets(verify, batches)


def similar_classes(classes: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between classes whose five-grams reach the threshold, verified.

    ``classes`` has id, copies (its documents), size (its five-grams) and values
    (its MinHash signature); ``texts`` has id and text.  Returns rows of id, to
    (a class that it hangs together with, or itself) and linked (documents of
    other classes that it is linked to), to be summed by id.
    """
    spark = classes.sparkSession
    ship_package(spark)

    def bands(batch):
        return {"id": batch.column("id"), "keys": _signatures(batch).view(np.int64).tolist()}

    rows = (map_batches(classes.select("id", "values"), bands, "id long, keys array<bigint>")
            .select("id", F.posexplode("keys").alias("band", "key")))
    sizes = (rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
             .select("band", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    crowded = materialize(_dealt(rows.join(sizes, ["band", "key"]), "band", "key").drop("key"), "near-buckets")
    pairs = _sorted_buckets(crowded.join(classes.select("id", "values"), "id")).mapInArrow(
        _candidates(threshold), "a long, b long")
    near = connected(materialize(pairs.distinct(), "near-candidates"))

    # Whole texts travel once for each part that their set is split into.
    placed = classes.join(near, "id")
    blocks = placed.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    dealt = _dealt(placed.join(blocks, "group").select("id", "group", "blocks", "copies", "values"), "group")
    wanted = texts.join(near.select("id"), "id", "left_semi").dropDuplicates(["id"])
    return _sorted_buckets(dealt.drop("group").join(wanted, "id")).mapInArrow(
        _verified(threshold), "id long, to long, linked long")


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest id that each id of the pairs is connected to: id, group."""
    edges = materialize(pairs.union(pairs.select("b", "a")).toDF("id", "to"), "near-edges")
    groups = materialize(edges.groupBy("id").agg(F.least("id", F.min("to")).alias("group")), "near-groups")
    while True:
        of = groups.select(F.col("id").alias("to"), F.col("group").alias("to_group"))
        nearest = edges.join(of, "to").groupBy("id").agg(F.min("to_group").alias("near"))
        joined = groups.join(nearest, "id").select(
            "id", F.col("group").alias("before"), F.least("group", "near").alias("to"))
        # Then straight to the group of the group.
        moved = materialize(joined.join(of, "to").select(
            "id", "before", F.least("to", "to_group").alias("group")), "near-groups")
        groups = moved.select("id", "group")
        if moved.where("before <> group").isEmpty():
            return groups


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents, stored, each row with a number of its own in ``_row``."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "near-rows")


def _row_groups(rows: DataFrame, threshold: float) -> DataFrame:
    """For each numbered row: _row, doc_id, class_id, group_id, n_links, and
    group_row, the number of a row that stands for its group."""
    def sign(batch):
        found = [shingles(t) for t in texts_of(batch)]
        return {"_row": batch.column("_row"), "doc_id": batch.column("doc_id"),
                "content": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else None for s in found],
                "total": [int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in found],
                "size": [len(s) for s in found],
                "values": [signature(s).tobytes() if len(s) else None for s in found]}

    signed = materialize(map_batches(
        rows.select("_row", "doc_id", "text"), sign,
        "_row long, doc_id long, content long, total long, size long, values binary"), "near-signatures")
    classes = materialize(
        signed.where("content is not null").groupBy("content", "total")
        .agg(F.min("_row").alias("id"), F.min("doc_id").alias("class_doc"), F.count("*").alias("copies"),
             F.first("size").alias("size"), F.first("values").alias("values")), "near-classes")
    links = materialize(similar_classes(
        classes.drop("class_doc"), rows.select(F.col("_row").alias("id"), "text"), threshold), "near-links")
    linked = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = connected(links.where("id <> to").select(F.col("id").alias("a"), F.col("to").alias("b")))
    # Rows without a doc_id leave a class or group without a name: a hash is its name then.
    named = (groups.join(classes.select("id", "class_doc"), "id").groupBy("group")
             .agg(F.min("class_doc").alias("group_doc")))
    described = (classes.join(linked, "id", "left").join(groups, "id", "left")
                 .withColumn("group", F.coalesce("group", "id")).join(named, "group", "left")
                 .select("content", "total", F.col("group").alias("group_row"),
                         F.coalesce("class_doc", F.xxhash64("id")).alias("class_id"),
                         F.coalesce("group_doc", "class_doc", F.xxhash64("group")).alias("group_id"),
                         (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    own = F.coalesce("doc_id", F.xxhash64("_row"))
    return signed.select("_row", "doc_id", "content", "total").join(described, ["content", "total"], "left").select(
        "_row", "doc_id", F.coalesce("class_id", own).alias("class_id"), F.coalesce("group_id", own).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group_row", "_row").alias("group_row"))


def duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For each document: doc_id, class_id, group_id, n_links.

    Documents of a class have the same five-grams.  n_links counts the other
    documents that reach the threshold, copies included; a group is what links
    connect.  Both are named by their smallest doc_id, or by a hash where all
    doc_ids are null.  Texts without words are linked to nothing: each is a
    class and group of its own.  Every row counts as a document, also with a
    repeated or null doc_id.
    """
    return _row_groups(_numbered(docs.select("doc_id", "text")), threshold).select(
        "doc_id", "class_id", "group_id", "n_links")


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each group: one with the smallest doc_id, or a null one if there is no other."""
    docs, own_names = set_aside(docs, "doc_id", "text")
    rows = _numbered(docs)
    first = _row_groups(rows, threshold).groupBy("group_row").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*own_names)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes, groups and numbers of links of all documents."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
