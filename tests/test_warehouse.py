"""The loaded transactions table and the export folder."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import loading
from ledgerlens.schemas import SOURCE_COLUMNS


def test_export_folder_holds_what_was_reported(spark, data_root, tmp_path):
    data, out = os.path.join(data_root, "sf0.001"), f"{tmp_path}/export"
    written = {row.table_name: row.rows for row in loading.export_bundle(spark, data, out).collect()}
    assert len(written) == 7
    for name, rows in written.items():
        assert spark.read.option("header", True).option("multiLine", True).csv(f"{out}/{name}").count() == rows


def counting(df, reads):
    """The same rows; ``reads`` grows by one whenever one of them is computed."""
    def read(_):
        reads.add(1)
        return True
    return df.where(F.udf(read, "boolean")("id"))
