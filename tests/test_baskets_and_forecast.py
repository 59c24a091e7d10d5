"""Market baskets, forecasts and delivery changes. Every input row here is made up for the test."""

import datetime as dt

import pytest
from tierhouse.plans import baskets, forecast, reconcile


def test_pairs_count_once_per_order(spark):
    lines = [("1", "a"), ("1", "a"), ("1", "b"), ("2", "b"), ("2", "a"), ("3", "a"), ("4", "c"), ("4", "A"), (None, "a"), (None, "b"), ("5", None)]
    sales = spark.createDataFrame(lines, "sls_ord_num STRING, sls_prd_key STRING")
    assert sorted(map(tuple, baskets.products_bought_together(sales).collect())) == [
        ("A", "c", 1, 1, 1, 4.0),
        ("a", "b", 2, 3, 2, pytest.approx(4 / 3)),
    ]


def test_row_changes_count_copies(spark):
    old = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, None), (3, "y")], "k INT, v STRING")
    new = spark.createDataFrame([(1, "x"), (2, None), (3, "Y"), (3, "Y")], "k INT, v STRING")
    assert tuple(reconcile.row_changes(old, new).first()) == (5, 4, 2, 2, 3)
    assert tuple(reconcile.row_changes(old, old).first()) == (5, 5, 5, 0, 0)
    assert tuple(reconcile.row_changes(old.limit(0), new).first()) == (0, 4, 0, 4, 0)


def _months(spark, by_cat):
    rows = [(cat, dt.date(2021 + i // 12, i % 12 + 1, 1), v) for cat, values in by_cat.items() for i, v in enumerate(values) if v]
    return spark.createDataFrame(rows, "cat STRING, order_month DATE, revenue BIGINT")


def test_forecast_follows_seasons_and_levels(spark):
    seasonal = [100 if m == 11 else 10 for m in range(12)] * 4
    fallen = [1000] * 12 + [10] * 36
    monthly = _months(spark, {"toys": seasonal, None: fallen, "new": [0] * 47 + [5]})
    got = {(r["cat"], r["order_month"]): r["forecast"] for r in forecast.category_revenue_forecast(monthly, "2024-01-01").collect()}
    assert len(got) == 24 and {c for c, _ in got} == {"toys", None}
    assert got["toys", dt.date(2024, 12, 1)] == 100 and got["toys", dt.date(2024, 5, 1)] == 10
    assert got[None, dt.date(2024, 12, 1)] == 10
