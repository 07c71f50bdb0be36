"""Global order statistics without moving every row into one task.

A plain ``Window.orderBy`` puts the whole table in a single partition.  Here
Spark partitions the rows by range of the ordering key.  A window over each
partition gives the running weight inside it, which is stored together with
the partition's number, and the total weight of all earlier partitions is added
from a table with one row a partition.

Because the key must be a total order (ties broken by a unique column), a
heavy value such as Frequency = 1 for a third of all customers is spread
over as many ranges as its size demands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.session import materialize

# Rows per range: each range is sorted by one task, so this bounds a task's
# sort at roughly this many rows.
ROWS_PER_RANGE = 2_000_000


def running_totals(df: DataFrame, key_cols: list[str], weights: dict[str, Column],
                   rows_per_range: int = ROWS_PER_RANGE, n_rows: int | None = None) -> DataFrame:
    """Add, for every ``name -> weight`` pair, a column ``name`` = total weight
    of the rows strictly before each row in ``key_cols`` order.

    ``key_cols`` must order the rows totally (unique, non-null).  The input
    should be a stored table: it is counted first, unless ``n_rows`` is given.
    """
    if n_rows is None:
        n_rows = df.count()
    ranges = math.ceil(n_rows / rows_per_range)
    if ranges > 1:
        df = df.repartitionByRange(ranges, *key_cols).withColumn("_range", F.spark_partition_id())
    else:
        df = df.withColumn("_range", F.lit(0))
    earlier = (Window.partitionBy("_range").orderBy(*key_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    weight = {name: F.coalesce(col.cast("bigint"), F.lit(0)) for name, col in weights.items()}
    inside = df.select("*", *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(name) for name, w in weight.items()],
                       *[w.alias(f"_weight_{name}") for name, w in weight.items()])
    own = [f"_weight_{name}" for name in weights]
    if ranges <= 1:
        return inside.drop("_range", *own)
    inside = materialize(inside, "ranges")
    totals = inside.groupBy("_range").agg(*[F.sum(w).alias(w) for w in own])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    offsets = totals.select("_range", *[F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"_before{w}") for w in own])
    kept = [c for c in inside.columns if c != "_range" and c not in own]
    return inside.join(F.broadcast(offsets), "_range").select(
        *[(F.col(c) + F.col(f"_before_weight_{c}")).alias(c) if c in weights else F.col(c) for c in kept])


def weight_before(df: DataFrame, key_cols: list[str], weight: Column | None = None,
                  out_col: str = "before", rows_per_range: int = ROWS_PER_RANGE,
                  n_rows: int | None = None) -> DataFrame:
    """Add ``out_col`` = total weight (default 1 per row) of the rows strictly
    before each row, so ``out_col + 1`` is the global row number."""
    w = F.lit(1) if weight is None else weight
    return running_totals(df, key_cols, {out_col: w}, rows_per_range, n_rows)


def exact_quantiles(df: DataFrame, value: str, shares: dict[str, float], by: str | None = None,
                    rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Exact, linearly interpolated quantiles of a column: one row per ``by``
    value (which must be few and not null), one column per name in ``shares``.

    They are read from running counts of the different values, so no task ever
    holds all values of a group.  Null values are left out.
    """
    group = [by] if by else []
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_n")),
                         "value-counts")
    placed = weight_before(counts, [*group, value], F.col("_n"), "_before", rows_per_range)
    totals = placed.groupBy(*group).agg(F.min("_before").alias("_start"), F.sum("_n").alias("_all"))
    rows = placed.join(F.broadcast(totals), by) if by else placed.crossJoin(F.broadcast(totals))
    first = F.col("_before") - F.col("_start")
    at = lambda place: F.max(F.when((first <= place) & (place < first + F.col("_n")), F.col(value)))
    picked, columns = [], []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_all") - 1)
        low, high = F.floor(place), F.ceil(place)
        picked += [at(low).alias(f"_low_{name}"), at(high).alias(f"_high_{name}"),
                   F.max(place - low).alias(f"_past_{name}"), F.max(high - place).alias(f"_left_{name}")]
        low, high, past, left = (F.col(f"_{part}_{name}") for part in ("low", "high", "past", "left"))
        columns.append(F.when(low == high, low).otherwise(left * low + past * high).alias(name))
    return rows.groupBy(*group).agg(*picked).select(*group, *columns)
