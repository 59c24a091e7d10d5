"""Plan shape and properties of the cleaning jobs."""

import io
from contextlib import redirect_stdout

import pytest

from tierhouse import model
from tierhouse.plans import gold, reconcile, reports
from tierhouse.sources.tables import read_table

AS_OF = "2025-01-01 00:00:00"


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue().split("\n\n")[0]


def test_scan_reads_only_needed_columns(spark, sf001):
    buf = io.StringIO()
    with redirect_stdout(buf):
        reports.shipping_lead_times_from(spark, sf001).explain("formatted")
    schemas = [line for line in buf.getvalue().splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<sls_order_dt:int,sls_ship_dt:int>"]


def test_order_lines_are_scanned_once(spark, sf001):
    for job in (gold.fact_sales_from, gold.products_changed_in_transit_from, reports.sales_by_category_year_from, reports.product_margin_by_year_from):
        buf = io.StringIO()
        with redirect_stdout(buf):
            job(spark, sf001).explain("formatted")
        scans = [line for line in buf.getvalue().splitlines() if line.startswith("ReadSchema") and "sls_" in line]
        assert len(scans) == 1, job.__name__


def test_sales_cube_counts_without_a_copy_of_every_order_per_total(spark, sf001):
    plan = reports.sales_cube_from(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_monthly_distinct_counts_do_not_copy_rows(spark, sf001):
    assert "Expand" not in _plan(reports.monthly_sales_summary_from(spark, sf001))


def test_column_profile_does_not_copy_rows(spark, sf001):
    assert "Expand" not in _plan(reconcile.bronze_column_profile_from(spark, sf001))
