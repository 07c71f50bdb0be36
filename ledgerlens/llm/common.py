"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import ship_package

# Documents run to a hundred thousand characters and more, so a Python worker
# gets them in small Arrow batches.
ROWS_PER_BATCH = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file from ``folder`` (default: TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str | T.StructType) -> DataFrame:
    """Apply ``fn`` to Arrow batches inside the tasks that hold the rows.

    ``fn`` gets one record batch and returns the output columns by name.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    arrow_schema = arrow_schema_of(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = fn(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow_schema], schema=arrow_schema)

    return df.mapInArrow(run, schema)


def arrow_schema_of(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[F.Column]]:
    """The documents with all columns but ``used`` under neutral names, so that an
    operator's own columns cannot clash with them, and what gives the names back."""
    names = {c: c if c in used else f"_column_{i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]),
            [F.col(name).alias(c) for c, name in names.items()])


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's strings, nulls read as empty texts."""
    return [t or "" for t in batch.column(column).to_pylist()]


@functools.lru_cache(maxsize=4)
def worker_copy(build: Callable, content: bytes):
    """``build(content)``, made once in each Python worker."""
    return build(content)


def crc_fold(column: str, folds: int) -> F.Column:
    """Which of ``folds`` parts a row belongs to, from the CRC-32 of an id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def usable_vector(column: str) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(column).isNotNull() & finite


def vectors_of(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))
