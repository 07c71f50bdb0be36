"""Quintile scoring and segment rules on small hand-made customer tables."""

import itertools

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import SEGMENT_NAMES, segment_of
from ledgerlens.operators.rfm import assign_segments, rfm_scores


def _rfm(spark, recency=None, frequency=None, monetary=None, n=None):
    n = n or len(recency or frequency or monetary)
    rows = []
    for i in range(n):
        rows.append((i + 1, (recency or [1] * n)[i], (frequency or list(range(1, n + 1)))[i],
                     str((monetary or list(range(1, n + 1)))[i]), None))
    return spark.createDataFrame(rows, "CustomerID bigint, Recency int, Frequency bigint, Monetary string, "
                                       "LastPurchaseDate date").withColumn("Monetary", F.col("Monetary").cast("decimal(18,2)"))


def _scores(df, col, **kw):
    return [r[col] for r in rfm_scores(df, **kw).orderBy("CustomerID").collect()]


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
    ([10, 20, 20, 20, 30, 40, 50, 60, 70, 80], [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]),
    ([1, 1, 1, 1, 1, 1, 2, 3, 4, 5], [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
])
def test_frequency_scores(spark, values, expected):
    assert _scores(_rfm(spark, frequency=values), "F_Score") == expected


def test_recency_fallback_most_recent_scores_five(spark):
    df = _rfm(spark, recency=[1, 1, 1, 1, 1, 1, 20, 30, 40, 50])
    assert _scores(df, "R_Score") == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]


def test_recency_fallback_strict_reproduces_original(spark):
    df = _rfm(spark, recency=[1, 1, 1, 1, 1, 1, 20, 30, 40, 50])
    assert _scores(df, "R_Score", double_reversal=True) == [3, 3, 2, 2, 1, 1, 4, 4, 5, 5]


def test_multi_range_ranking_matches_single_range(spark):
    import random
    rnd = random.Random(7)
    vals = [rnd.randint(1, 40) for _ in range(400)]
    df = _rfm(spark, frequency=vals, monetary=[rnd.randint(1, 10) for _ in range(400)])
    one = rfm_scores(df).orderBy("CustomerID").collect()
    many = rfm_scores(df, rows_per_range=37).orderBy("CustomerID").collect()
    assert one == many


def test_single_customer_scores_one(spark):
    df = _rfm(spark, recency=[3], frequency=[2], monetary=[5])
    row = rfm_scores(df).first()
    assert (row["R_Score"], row["F_Score"], row["M_Score"]) == (5, 1, 1)


def test_segment_cells(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    counts = {r["s"]: r["count"] for r in
              df.select(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count().collect()}
    assert counts == {"Lost": 1, "Can't Lose Them": 8, "Champions": 8, "Recent Customers": 2,
                      "Loyal Customers": 19, "Promising": 10, "Potential Loyalists": 36,
                      "Need Attention": 4, "About to Sleep": 3, "At Risk": 9, "Hibernating": 3,
                      "Other": 22}
    assert set(counts) == set(SEGMENT_NAMES)


@pytest.mark.parametrize("code,name", [("111", "Lost"), ("155", "Can't Lose Them"), ("511", "Recent Customers"),
                                       ("311", "Promising"), ("515", "Potential Loyalists"),
                                       ("233", "Need Attention"), ("211", "About to Sleep"), ("133", "At Risk"),
                                       ("122", "Hibernating"), ("215", "Other")])
def test_segment_spot_checks(spark, code, name):
    r, f, m = (int(c) for c in code)
    df = spark.createDataFrame([(r, f, m)], "R_Score int, F_Score int, M_Score int")
    assert assign_segments(df).first()["Segment"] == name
