"""Dashboard filters and BI slicers on a few made-up customers and lines."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerlens.operators import dashboard
from ledgerlens.schemas import SEGMENTS


@pytest.fixture(scope="module")
def customers(spark):
    day = date(2011, 12, 1)
    rows = [(0, 9, 1, Decimal("10.00"), day, 1, 1, 1, "111", 3, "Lost"),
            (120, 2, 4, Decimal("90.00"), day, 5, 5, 5, "555", 15, "Champions"),
            (1203, 5, 2, Decimal("90.00"), day, 3, 3, 5, "335", 11, "At Risk"),
            (312, 7, 3, Decimal("30.00"), day, 2, 4, 3, "243", 9, "At Risk")]
    return spark.createDataFrame(rows, SEGMENTS)


@pytest.mark.parametrize("filters, expected", [
    ({}, [120, 1203, 312, 0]),  # equal spend: smaller id first
    ({"text": "12"}, [120, 1203, 312]),
    ({"text": "0"}, [120, 1203, 0]),
    ({"text": "12", "segment": "At Risk"}, [1203, 312]),
    ({"segment": "at risk"}, []),
    ({"sort": "Recency", "ascending": True}, [120, 1203, 312, 0]),
    ({"sort": "Segment", "ascending": True}, [312, 1203, 120, 0]),
    ({"sort": "CustomerID", "n": 2}, [1203, 312]),
])
def test_customer_search(customers, filters, expected):
    found = dashboard.search_customers(customers, **filters).orderBy("position").collect()
    assert [row.CustomerID for row in found] == expected
    assert [row.position for row in found] == list(range(1, len(expected) + 1))


def test_search_refuses_other_sort_columns(customers):
    with pytest.raises(ValueError, match="sort must be one of"):
        dashboard.search_customers(customers, sort="LastPurchaseDate")


def test_measures_of_chosen_segments(customers):
    got = dashboard.bi_measures(customers, segments=["At Risk", "Champions"]).first()
    assert (got.Total_Revenue, got.Total_Customers, got.Champions_Count, got.At_Risk_Count) == (Decimal("210.00"), 3, 1, 2)
    assert got.Avg_Order_Value == pytest.approx(210 / 9) and got.At_Risk_Pct == pytest.approx(2 / 3)
    none = dashboard.bi_measures(customers, segments=[]).first()
    assert none.Total_Customers == 0 and none.Revenue_per_Customer is None


def test_lines_and_revenue_of_chosen_segments(spark, customers):
    lines = spark.createDataFrame(
        [(120, datetime(2011, 1, 31, 9), Decimal("1.00")), (120, datetime(2011, 2, 1, 9), Decimal("2.00")),
         (312, datetime(2011, 2, 6, 9), Decimal("4.00")), (77, datetime(2011, 2, 7, 9), Decimal("8.00"))],
        "CustomerID long, InvoiceDate timestamp_ntz, TotalPrice decimal(18,2)")
    joined = dashboard.transactions_with_segments(lines, customers)
    assert {row.CustomerID: row.Segment for row in joined.collect()} == {120: "Champions", 312: "At Risk", 77: None}
    chosen = dashboard.transactions_with_segments(lines, customers, ["Champions", "At Risk"])
    trend = lambda grain: {str(row.period_start): (int(row.Revenue), row.Lines)
                           for row in dashboard.revenue_trend(chosen, grain).collect()}
    assert trend("month") == {"2011-01-01": (1, 1), "2011-02-01": (6, 2)}
    assert trend("week") == {"2011-01-31": (7, 3)}
    assert len(trend("day")) == 3
