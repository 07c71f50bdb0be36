"""Packing documents into as few fixed-length token sequences as possible.

Which pieces share a sequence depends only on how many pieces there are of each
length.  So Spark counts lengths, the plan is made from that histogram (its
size is bounded by the sequence length, whatever the corpus), and Spark deals
the pieces out by their rank among those of the same length.

The plan is a configuration linear program: how often to use each combination
of lengths that fits a sequence.  Multiplicative weights solve it: each round
prices a length by how far it still is from being covered, and a knapsack
dynamic program finds the combination worth most.  Lengths are grouped upwards
to 256 sizes for that.  The solution is rounded down, and what is left goes,
longest first, to the sequence with the least space that still holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.common import (map_batches, read_table, texts_of, tokenizer_file, worker_copy)
from ledgerlens.llm.tokens import WordEndEncoder
from ledgerlens.session import materialize, ship_package

CAPACITY = 4096
SIZES = 256
ROUNDS = 600
STEEPNESS = 100.0  # how fast a size that is being covered loses its price
# Pieces shorter than this share of a sequence fill gaps instead.
SMALL = 1 / 4


def best_combination(prices: np.ndarray, space: int) -> np.ndarray:
    """Copies of each size 1..len(prices) worth most within ``space`` (knapsack)."""
    sizes = np.arange(1, len(prices) + 1)
    worth, last = np.zeros(space + 1), np.zeros(space + 1, int)
    for filled in range(1, space + 1):
        usable = min(filled, len(prices))
        options = worth[filled - usable:filled][::-1] + prices[:usable]
        choice = int(options.argmax())
        worth[filled], last[filled] = options[choice], choice
        if options[choice] <= worth[filled - 1]:
            worth[filled], last[filled] = worth[filled - 1], -1
    counts = np.zeros(len(prices), int)
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            counts[last[space]] += 1
            space -= sizes[last[space]]
    return counts


def fractional_plan(demand: np.ndarray, space: int, rounds: int = ROUNDS) -> Counter:
    """Sequences per combination that together nearly cover ``demand`` by size."""
    wanted = demand > 0
    need = max(1.0, float((demand * np.arange(1, len(demand) + 1)).sum()) / space)
    covered, chosen = np.zeros(len(demand)), Counter()
    share = np.divide(1.0, demand, out=np.zeros(len(demand)), where=wanted)
    for _ in range(rounds):
        pull = STEEPNESS * covered * share
        prices = np.exp(-(pull - pull[wanted].min())) * share * wanted
        combination = best_combination(prices, space)
        covered += combination * (need / rounds)
        chosen[tuple(combination)] += need / rounds
    return chosen


class _Plan:
    """Hands pieces of each length, by rank, to runs of consecutive sequences."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, dict(histogram)
        self.rank = Counter()
        self.runs: list[tuple[int, int, int]] = []  # length, first rank, first sequence
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by space left
        self.spaces: list[int] = []

    def put(self, length: int, count: int, first: int) -> None:
        self.runs.append((length, self.rank[length], first))
        self.rank[length] += count
        self.left[length] -= count

    def keep_open(self, first: int, count: int, space: int) -> None:
        if space and count:
            if not self.open[space]:
                insort(self.spaces, space)
            self.open[space].append((first, count))

    def use(self, combination: list[tuple[list[int], int]], times: int) -> None:
        """Fill ``times`` new sequences; each entry: lengths of one size, copies."""
        runs = [(self.sequences, times, self.capacity)]
        self.sequences += times
        for lengths, copies in combination:
            for _ in range(copies):
                filled = []
                for first, count, space in runs:
                    while count:
                        while not self.left[lengths[-1]]:
                            lengths.pop()
                        some = min(count, self.left[lengths[-1]])
                        self.put(lengths[-1], some, first)
                        filled.append((first, some, space - lengths[-1]))
                        first, count = first + some, count - some
                runs = filled
        for run in runs:
            self.keep_open(*run)

    def fill_up(self, length: int) -> None:
        """Best fit for all that is left of a length."""
        while count := self.left[length]:
            at = bisect_left(self.spaces, length)
            if at < len(self.spaces):
                space = self.spaces[at]
                first, free = self.open[space].pop()
                if not self.open[space]:
                    self.spaces.pop(at)
                some = min(count, free)
                self.put(length, some, first)
                self.keep_open(first + some, free - some, space)
                self.keep_open(first, some, space - length)
            else:
                copies = min(count, self.capacity // length)
                times = count // copies
                for _ in range(copies):
                    self.put(length, times, self.sequences)
                self.keep_open(self.sequences, times, self.capacity - copies * length)
                self.sequences += times


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Runs (length, first rank, first sequence) and the number of sequences.

    The pieces of a run, in rank order, go to consecutive sequences.
    """
    plan = _Plan(histogram, capacity)
    unit = -(-capacity // SIZES)
    space = capacity // unit
    by_size: dict[int, list[int]] = defaultdict(list)
    for length in sorted(histogram):
        if (size := -(-length // unit)) < space and length >= SMALL * capacity:
            by_size[size].append(length)
    if by_size:
        demand = np.array([sum(histogram[x] for x in by_size[s]) for s in range(1, max(by_size) + 1)])
        for combination, times in fractional_plan(demand, space).most_common():
            sizes = [i for i, copies in enumerate(combination) if copies]
            times = min([int(times), *(int(demand[i]) // combination[i] for i in sizes)]) if sizes else 0
            if times:
                for i in sizes:
                    demand[i] -= times * combination[i]
                plan.use([(by_size[i + 1], combination[i]) for i in reversed(sizes)], times)
    for length in sorted(histogram, reverse=True):
        plan.fill_up(length)
    return np.array(plan.runs, np.int64).reshape(-1, 3), plan.sequences


def token_pieces(docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and ``end_id``, cut only where longer than ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit).  Null and empty texts give a
    piece with the end id alone; repeated rows stay; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batch):
        rows = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
        encoder = worker_copy(WordEndEncoder, shared.value)
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch))):
            ids += end
            for piece, at in enumerate(range(0, len(ids), width)):
                part = ids[at:at + width]
                for name, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, part)):
                    rows[name].append(value)
        return rows

    return map_batches(docs.select("doc_id", "text"), cut,
                       "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Offsets in a sequence run from 0 without gaps.  Any other columns stay, but
    for earlier ones named sequence_id or offset.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    ship_package(spark)

    def ranked_in_task(batches):
        seen: Counter[int] = Counter()
        for batch in batches:
            ranks = []
            for length in batch.column("length").to_pylist():
                ranks.append(seen[length])
                seen[length] += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks, pa.int64())], names=[*batch.schema.names, "_row"])

    numbered = T.StructType([*pieces.schema, T.StructField("_part", T.IntegerType()), T.StructField("_row", T.LongType())])
    stored = materialize(pieces.withColumn("_part", F.spark_partition_id()).mapInArrow(ranked_in_task, numbered), "token-pieces")
    # Ranks count up within a length and part, so one frequent length is no hot group.
    counts = materialize(stored.groupBy("length", "_part").agg(F.count("*").alias("_n")), "piece-lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs, _ = plan_sequences(histogram, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = (stored.join(starts, ["length", "_part"])
              .select(*columns, (F.col("_before") + F.col("_row")).alias("_rank")))
    shared = spark.sparkContext.broadcast(runs)

    def place(batch):
        length, first, sequence = shared.value.T
        lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "_rank"))
        # Runs are sorted by length and first rank; one key finds the run of each piece.
        order = np.searchsorted(first + (length << 44), ranks + (lengths << 44), side="right") - 1
        return {**{c: batch.column(c) for c in columns},
                "sequence_id": sequence[order] + ranks - first[order]}

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType())])
    in_order = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), *columns)
                .rowsBetween(Window.unboundedPreceding, -1))
    return map_batches(ranked, place, schema).withColumn(
        "offset", F.coalesce(F.sum("length").over(in_order), F.lit(0)))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Token ids and pieces of each sequence: sequence_id, length, ids, pieces."""
    places = ["offset", "doc_id", "piece", "start", "length"]
    parts = F.array_sort(F.collect_list(F.struct(*places, "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length",
        F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"),
        F.transform("parts", lambda p: F.struct(*[p[c].alias(c) for c in places])).alias("pieces"))


def pack_training_sequences(docs: DataFrame, tokenizer: bytes, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token ids in sequences: sequence_id, length, ids, pieces.

    ``ids`` are little-endian unsigned 32-bit; ``pieces`` lists in order which part
    of which document stands where: offset, doc_id, piece, start, length.
    """
    return packed_sequences(pack(token_pieces(docs, tokenizer, end_id, capacity), capacity))


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
