"""The core stages from raw invoice lines to segments, with stored outputs.

Each stage output that later work scans more than once (customers, scores,
segments) is written once as Parquet in the shared folder.  Within one
session a stage is reused while its input is unchanged (same files, sizes
and modification times), the way a data team reruns only stale stages.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import clean_transactions
from ledgerlens.operators.rfm import assign_segments, rfm_scores, rfm_values
from ledgerlens.schemas import RFM_SCORES, RFM_VALUES, SEGMENTS, TRANSACTIONS
from ledgerlens.session import shared_dir
from ledgerlens.sources.invoice_lines import (read_db_transactions, read_invoice_lines,
                                              read_landing_files, table_path)
from ledgerlens.sources.tables import files_digest, replace_table

# The tables that later jobs start from, by the names they are stored under.
STAGE_TABLES = {"cleaned_transactions": TRANSACTIONS, "rfm_values": RFM_VALUES,
                "rfm_scores": RFM_SCORES, "customer_segments": SEGMENTS}

_STAGES: dict[tuple, DataFrame] = {}


def input_signature(spark: SparkSession, path: str) -> str:
    """Digest of a table's location, files, sizes and modification times."""
    return hashlib.sha1(f"{path}|{files_digest(spark, path)}".encode()).hexdigest()


def clear_stage_cache() -> None:
    """Forget stored stages, so the next request recomputes them."""
    _STAGES.clear()


def _cached(spark: SparkSession, key: tuple, build) -> DataFrame:
    full = (spark.sparkContext.applicationId,) + key
    if full not in _STAGES:
        _STAGES[full] = build()
    return _STAGES[full]


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def db_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_db_transactions(spark, table_path(data_dir, "loaded_transactions"))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_files(spark, table_path(data_dir, "landing_files"))


def _sig(spark: SparkSession, data_dir: str) -> str:
    return input_signature(spark, table_path(data_dir, "invoice_lines"))


def stage_folder(spark: SparkSession, data_dir: str) -> str:
    """Where this session stores the stage tables of the current input."""
    return f"{shared_dir(spark)}/ledgerlens/stages-{_sig(spark, data_dir)}"


def _stored(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    folder = stage_folder(spark, data_dir)
    return _cached(spark, (name, folder), lambda: replace_table(build(), folder, name))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions: the stored table when this session already
    stored it for the current input, else a lazy plan over the raw table."""
    key = (spark.sparkContext.applicationId, "cleaned_transactions", stage_folder(spark, data_dir))
    if key in _STAGES:
        return _STAGES[key]
    return clean_transactions(raw_lines(spark, data_dir))


def stored_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions, stored once per input version."""
    return _stored(spark, data_dir, "cleaned_transactions",
                   lambda: clean_transactions(raw_lines(spark, data_dir)))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rfm_values table (stored)."""
    return _stored(spark, data_dir, "rfm_values", lambda: rfm_values(stored_cleaned_lines(spark, data_dir)))


def scored_customers(spark: SparkSession, data_dir: str, double_reversal: bool = False) -> DataFrame:
    """The rfm_scores table (stored)."""
    return _stored(spark, data_dir, "rfm_scores_strict" if double_reversal else "rfm_scores",
                   lambda: rfm_scores(customers(spark, data_dir), double_reversal=double_reversal))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer_segments table (stored)."""
    return _stored(spark, data_dir, "customer_segments",
                   lambda: assign_segments(scored_customers(spark, data_dir)))


def store_segment_stages(lines: DataFrame, destination: str) -> DataFrame:
    """Replace the four stage tables of the destination from raw lines, each
    from the one before as stored; returns the segments."""
    cleaned = replace_table(clean_transactions(lines), destination, "cleaned_transactions")
    values = replace_table(rfm_values(cleaned), destination, "rfm_values")
    scores = replace_table(rfm_scores(values), destination, "rfm_scores")
    return replace_table(assign_segments(scores), destination, "customer_segments")


def published(df: DataFrame, destination: str | None, name: str) -> DataFrame:
    """``df``, stored as table ``name`` of the destination when one is given."""
    return replace_table(df, destination, name) if destination else df
