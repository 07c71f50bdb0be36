"""Model preparation: seeded splits and standardisation.

Splits order rows by a seeded hash of their key, so membership depends only
on the key, the seed and the data -- not on partitioning or run order.  The
positions inside each stratum come from the distributed running totals, so
no stratum is ever sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.operators.ranking import ROWS_PER_RANGE, running_totals


def allocate_test_rows(class_sizes: dict, test_fraction: float) -> dict:
    """Test rows per stratum: ceil(test_fraction x n) in total, each stratum
    within one of its proportional share (largest remainders get the extra)."""
    n = sum(class_sizes.values())
    total = math.ceil(test_fraction * n - 1e-12)
    exact = {c: total * s / n for c, s in class_sizes.items()} if n else {}
    alloc = {c: math.floor(v) for c, v in exact.items()}
    rest = total - sum(alloc.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - alloc[c]), str(c)))[:rest]:
        alloc[c] += 1
    return alloc


def split_train_test(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42,
                     stratify: str | None = None, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add boolean ``in_test``: ceil(test_fraction x n) rows, proportionally
    per ``stratify`` value when given.  ``df`` should be a stored table."""
    stratum = F.col(stratify) if stratify else F.lit(0)
    sizes = {r["s"]: r["n"] for r in df.groupBy(stratum.alias("s")).count()
             .withColumnRenamed("count", "n").collect()}
    alloc = allocate_test_rows(sizes, test_fraction)
    strata = sorted(sizes, key=lambda v: (v is None, v))
    offset, bounds = 0, {}
    for s in strata:
        bounds[s] = (offset, offset + alloc[s])
        offset += sizes[s]
    keyed = df.withColumn("_stratum_rank", F.lit(0))
    for i, s in enumerate(strata):
        cond = stratum.isNull() if s is None else (stratum == F.lit(s))
        keyed = keyed.withColumn("_stratum_rank", F.when(cond, F.lit(i)).otherwise(F.col("_stratum_rank")))
    keyed = keyed.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = running_totals(keyed, ["_stratum_rank", "_h", key], {"_pos": F.lit(1)},
                            rows_per_range=rows_per_range, n_rows=sum(sizes.values()))
    in_test = F.lit(False)
    for i, s in enumerate(strata):
        lo, hi = bounds[s]
        in_test = in_test | ((F.col("_stratum_rank") == i) & (F.col("_pos") >= lo) & (F.col("_pos") < hi))
    return ranked.withColumn("in_test", in_test).drop("_stratum_rank", "_h", "_pos")


def scaling_params(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (a zero
    deviation is replaced by 1, so a constant column only centres)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    params = {}
    for c in cols:
        sd = row[f"s_{c}"]
        params[c] = (row[f"m_{c}"] or 0.0, sd if sd and sd > 0 else 1.0)
    return params


def standardized(cols: list[str], params: dict[str, tuple[float, float]]) -> list[Column]:
    """Z-score expressions (with literal mean and deviation) for ``cols``."""
    return [((F.col(c).cast("double") - F.lit(params[c][0])) / F.lit(params[c][1])).alias(f"z_{c}")
            for c in cols]


def assemble(df: DataFrame, cols: list[str], params: dict, out: str = "features") -> DataFrame:
    """Add the standardized columns ``z_<col>`` and a vector column ``out``."""
    with_z = df.select("*", *standardized(cols, params))
    return VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol=out).transform(with_z)
