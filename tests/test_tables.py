"""Named tables, and runs that resume from them."""

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import reporting, sales
from ledgerlens.sources.tables import (merge_table, open_table, remove_replaced_versions,
                                       replace_table)


def test_replaced_table_is_there_once(spark, tmp_path):
    folder = f"file:{tmp_path}"
    for rows in (5, 3):
        assert replace_table(spark.range(rows), folder, "numbers").count() == rows
    assert open_table(spark, folder, "numbers").count() == 3
    (tmp_path / "numbers" / "version-9-stopped").mkdir()
    assert open_table(spark, folder, "numbers").count() == 3


def test_wrong_tables_are_errors(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="rfm_values"):
        open_table(spark, folder, "rfm_values")
    right = spark.createDataFrame([], schemas.RFM_VALUES)
    for wrong, message in [(right.drop("Recency"), "no column Recency"),
                           (right.withColumn("Recency", F.lit("3")), "Recency .* is string, not int")]:
        replace_table(wrong, folder, "rfm_values")
        with pytest.raises(ValueError, match=message):
            open_table(spark, folder, "rfm_values", schemas.RFM_VALUES)


def test_jobs_replace_their_named_tables(spark, data_root, tmp_path):
    data, out = f"{data_root}/sf0.001", str(tmp_path)
    jobs = {"cleaned_transactions": reporting.clean_invoice_lines_report, "rfm_values": reporting.compute_rfm_values,
            "rfm_scores": reporting.score_rfm, "customer_segments": reporting.assign_segments}
    for name, job in jobs.items():
        job(spark, data, out)
        expected = job(spark, data, out)
        assert open_table(spark, out, name).exceptAll(expected).isEmpty()
        assert open_table(spark, out, name).count() == expected.count()
    assert open_table(spark, out, "data_quality_summary").count() == 1
    assert sales.check_stage_tables(spark, out).count() == 9 + 5 + 10 + 11


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    folder = str(tmp_path)
    customers = spark.range(5000).select(F.col("id").alias("CustomerID"), F.lit("a").alias("Segment"))
    merge_table(customers, folder, "segments", ["CustomerID"])
    change = spark.createDataFrame([(7, "b")], "CustomerID long, Segment string")
    reader = open_table(spark, folder, "segments")
    merged = merge_table(change, folder, "segments", ["CustomerID"])
    versions = sorted((tmp_path / "segments").glob("version-*"))
    assert [len(list(v.glob("_bucket=*"))) for v in versions] == [64, 1]
    assert merged.columns == ["CustomerID", "Segment"] and merged.count() == 5000
    assert merged.where("Segment = 'b'").collect() == change.collect()
    assert reader.where("Segment = 'b'").isEmpty() and reader.count() == 5000
    new = spark.createDataFrame([(None, "c"), (9999, "d")], change.schema)
    assert merge_table(new, folder, "segments", ["CustomerID"]).count() == 5002
    again = merge_table(new.withColumn("Segment", F.lit("e")), folder, "segments", ["CustomerID"])
    assert again.count() == 5002 and again.where("Segment = 'e'").count() == 2
    assert merge_table(new.limit(0), folder, "segments", ["CustomerID"]).count() == 5002


def test_replaced_versions_are_removed_behind_open_readers(spark, tmp_path):
    folder = str(tmp_path)
    (tmp_path / "numbers" / "version-0-of-another-process").mkdir(parents=True)
    for rows in range(1, 5):
        replace_table(spark.range(rows), folder, "numbers")
        if rows == 3:
            reader = open_table(spark, folder, "numbers")
    assert remove_replaced_versions(spark, folder, "numbers") == 2
    assert reader.count() == 3 and open_table(spark, folder, "numbers").count() == 4
    assert len(list((tmp_path / "numbers").iterdir())) == 3
    merge_table(spark.range(100), folder, "merged", ["id"])
    merge_table(spark.range(1), folder, "merged", ["id"])
    assert remove_replaced_versions(spark, folder, "merged", keep=0) == 0
    assert open_table(spark, folder, "merged").count() == 100
