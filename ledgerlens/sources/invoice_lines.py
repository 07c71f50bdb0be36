"""Readers for invoice-line tables, always with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.session import apply_recommended_conf


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw invoice lines (eight source columns plus ``loaded_at``).

    ``fmt='csv'`` reads the shop's CSV export: a header line, ISO-8859-1,
    values with commas double-quoted; ``loaded_at`` is then null.
    """
    apply_recommended_conf(spark)
    if fmt == "parquet":
        if missing := set(schemas.INVOICE_LINES.fieldNames()) - set(spark.read.parquet(path).columns):
            raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
        return spark.read.schema(schemas.INVOICE_LINES).parquet(path)
    if fmt == "csv":
        from pyspark.sql import functions as F
        df = (spark.read.schema(schemas.RAW_CSV)
              .option("header", True).option("encoding", "ISO-8859-1")
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
              .csv(path))
        return df.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    raise ValueError(f"unsupported format: {fmt}")


def read_db_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The reporting database's transactions table as stored (Parquet copy)."""
    apply_recommended_conf(spark)
    return spark.read.schema(schemas.DB_TRANSACTIONS).parquet(path)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw files: name, arrival time, size and bytes."""
    apply_recommended_conf(spark)
    return spark.read.schema(schemas.LANDING_FILES).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
