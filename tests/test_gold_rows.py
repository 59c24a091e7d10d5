"""Hand-worked rows for dimensions, the sales fact, reports and reconciliations. Every input row is made up for the test."""

import datetime as dt
from itertools import product

import pytest

from tierhouse.plans import gold, reconcile, reports

D = dt.date.fromisoformat


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected(*found):
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def sales(spark):
    """Two lines of one order repeat, one order has no number, dates and amounts are missing here and there."""
    lines = [
        ("o1", "a", 1, "2023-01-05", "2023-01-08", 100, 1),
        ("o1", "a", 1, "2023-01-05", "2023-01-08", 100, 1),
        ("o1", "b", 2, "2023-01-31", "2023-01-30", 50, 2),
        ("o2", "a", 1, "2024-03-01", None, 30, 3),
        (None, "b", None, "2024-03-02", "2024-03-02", None, 1),
        ("o3", None, 9, None, "2024-03-02", 7, None),
    ]
    return spark.createDataFrame(
        [(o, p, c, a and D(a), s and D(s), None, m, q, None) for o, p, c, a, s, m, q in lines],
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_ship_dt DATE, "
        "sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT",
    )


@pytest.fixture(scope="module")
def products(spark):
    """Product a changed in 2024, when two versions start on the same day; b has no category."""
    versions = [
        (1, "C1", "a", 10, "2022-01-01", "2023-12-31"),
        (3, "C2", "a", 12, "2024-01-01", None),
        (2, "C2", "a", 12, "2024-01-01", None),
        (4, None, "b", 5, "2024-01-01", None),
    ]
    return spark.createDataFrame(
        [(i, c, k, None, cost, None, D(s), e and D(e)) for i, c, k, cost, s, e in versions],
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, prd_start_dt DATE, prd_end_dt DATE",
    )


@pytest.fixture(scope="module")
def categories(spark):
    found = [("C1", "Bikes", "Road", "Yes"), ("C2", "Parts", "Chains", None), ("C2", "Parts", "Chains", None)]
    return spark.createDataFrame(found, "id STRING, cat STRING, subcat STRING, maintenance STRING")


@pytest.fixture(scope="module")
def customers_dim(spark):
    customers = spark.createDataFrame(
        [(1, "K1 "), (2, "K2"), (3, None)], "cst_id BIGINT, cst_key STRING"
    ).selectExpr(
        "*", "'n' cst_firstname", "'m' cst_lastname", "'Single' cst_marital_status", "'n/a' cst_gndr", "DATE'2024-01-01' cst_create_date"
    )
    demographics = spark.createDataFrame(
        [("K1", D("1980-01-02"), "Male"), ("K1", D("1990-01-02"), "Female"), ("K1", None, "Male"), (None, D("1970-01-01"), "Male")],
        "cid STRING, bdate DATE, gen STRING",
    )
    locations = spark.createDataFrame([("K1", "France"), ("K1", "Canada"), ("K2", None)], "cid STRING, cntry STRING")
    return gold.dim_customers(customers, demographics, locations)


def test_customers_take_one_match_of_each_kind(customers_dim):
    assert rows(customers_dim.select("cst_id", "bdate", "erp_gen", "country")) == expected(
        (1, D("1990-01-02"), "Female", "Canada"), (2, None, None, None), (3, None, None, None)
    )


def test_open_versions_carry_their_category(products, categories):
    found = gold.dim_products(products, categories).select("prd_id", "cat", "subcat", "maintenance")
    assert rows(found) == expected((2, "Parts", "Chains", None), (3, "Parts", "Chains", None), (4, None, None, None))


def test_every_line_gets_the_version_of_its_date(sales, products, customers_dim):
    found = gold.fact_sales(sales, products, customers_dim).select("sls_ord_num", "sls_prd_key", "prd_id", "customer_found")
    assert rows(found) == expected(
        ("o1", "a", 1, True), ("o1", "a", 1, True), ("o1", "b", None, True),
        ("o2", "a", 2, True), (None, "b", 4, False), ("o3", None, None, False),
    )


def test_monthly_series(sales):
    monthly = reports.monthly_sales_summary(sales)
    assert rows(monthly) == expected((D("2023-01-01"), 250, 4, 1, 2, 3), (D("2024-03-01"), 30, 4, 1, 1, 2))
    assert rows(reports.running_monthly_revenue(monthly)) == expected(
        (D("2023-01-01"), 250, 250, 250.0), (D("2024-03-01"), 30, 280, 30.0)
    )


def test_category_reports(sales, products, categories):
    assert rows(reports.sales_by_category_year(sales, products, categories)) == expected(
        (2023, "Bikes", "Road", 200, 2, 2), (2023, None, None, 50, 2, 1),
        (2024, "Parts", "Chains", 30, 3, 1), (2024, None, None, None, 1, 1),
    )
    assert rows(reports.category_revenue_share(sales, products, categories)) == expected(
        ("Bikes", 200, 200 / 287), ("Parts", 30, 30 / 287), (None, 57, 57 / 287)
    )


def test_sales_by_country(sales, customers_dim):
    assert rows(reports.sales_by_country(sales, customers_dim)) == expected(
        (2023, "Canada", 200, 1, 2), (2023, None, 50, 1, 1), (2024, "Canada", 30, 1, 1), (2024, None, None, 0, 1)
    )


def test_product_years(sales):
    assert rows(reports.top_products_by_year(sales, 1)) == expected((2023, 1, "a", 200), (2024, 1, "a", 30))
    assert rows(reports.product_yoy_performance(sales)) == expected(
        ("a", 2023, 200, None, None, 115.0, True), ("a", 2024, 30, 200, -170, 115.0, False),
        ("b", 2023, 50, None, None, 50.0, False), ("b", 2024, None, 50, None, 50.0, None),
    )


def test_customer_lifetime(sales):
    assert rows(reports.customer_lifetime_summary(sales, "2024-03-31 00:00:00")) == expected(
        (1, D("2023-01-05"), D("2024-03-01"), 2, 3, 5, 230, 14, 30),
        (2, D("2023-01-31"), D("2023-01-31"), 1, 1, 2, 50, 0, 425),
        (9, None, None, 1, 1, None, 7, None, None),
    )


def test_shipping_ages_and_costs(sales, products, customers_dim):
    assert rows(reports.shipping_lead_times(sales)) == expected((D("2023-01-01"), 3, 5 / 3, 3, 1), (D("2024-03-01"), 1, 0.0, 0, 0))
    assert rows(reports.customer_age_profile(customers_dim, "2020-01-01 00:00:00")) == expected((20, 1), (None, 2))
    changed = products.selectExpr("*", "'C' c").drop("cat_id").withColumnRenamed("c", "cat_id")
    assert rows(reports.product_cost_changes(changed)) == expected(("C", "a", 2, D("2024-01-01"), 10, 12, 2))


def test_orders_and_orphans(sales, products, categories, customers_dim):
    assert rows(reconcile.order_totals(sales)) == expected(
        ("o1", 3, 2, 4, 250, D("2023-01-05"), D("2023-01-30")), ("o2", 1, 1, 3, 30, D("2024-03-01"), None),
        ("o3", 1, 1, None, 7, None, D("2024-03-02")), (None, 1, 0, 1, None, D("2024-03-02"), D("2024-03-02")),
    )
    assert rows(reconcile.orphan_sales_customers(sales, customers_dim)) == expected((9, 1), (None, 1))
    assert rows(reconcile.orphan_sales_products(sales, products)) == [(None, 1)]
    assert rows(reconcile.product_category_orphans(products, categories)) == [(None, 1)]
    assert rows(reconcile.order_customer_conflicts(sales)) == [("o1", 2, 3)]
    copies = reconcile.sales_line_duplicates(sales).select("sls_ord_num", "sls_prd_key", "copies")
    assert rows(copies) == [("o1", "a", 2)]


def test_products_changed_in_transit(spark, products):
    """A brute-force search over every made-up version; intervals are open, closed and inverted."""
    more = products.union(spark.createDataFrame(
        [(5, "C3", "a", None, 7, None, D("2024-01-10"), D("2024-01-09")), (None, "C3", "a", None, 9, None, D("2024-01-10"), D("2024-01-20")),
         (6, "C3", "a", None, 8, None, D("2024-01-10"), D("2024-01-20")), (7, "C3", "c", None, 1, None, None, None)], products.schema))
    starts = ["2021-12-31", "2022-01-01", "2023-12-31", "2024-01-01", "2024-01-09", "2024-01-10", "2024-01-20", "2024-01-21", None]
    lines = [("o", k, 1, a and D(a), b and D(b), 3) for k in ("a", "b", "c", None) for a in starts for b in starts]
    lines += lines[:40] + [("o", "a", None, D("2023-12-31"), D("2024-01-01"), None)]
    table = spark.createDataFrame(lines, "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_ship_dt DATE, sls_quantity INT")
    versions = more.collect()

    def on(key, day):
        valid = [v for v in versions if v.prd_key == key and key and v.prd_start_dt and v.prd_start_dt <= day <= (v.prd_end_dt or day)]
        return min(valid, key=lambda v: (-v.prd_start_dt.toordinal(), v.prd_id is None, v.prd_id or 0, v.prd_cost), default=None)

    want = []
    for order, key, customer, ordered, shipped, n in lines:
        if ordered and shipped and ordered < shipped:
            a, b = on(key, ordered), on(key, shipped)
            if a and b and a.prd_start_dt != b.prd_start_dt:
                want.append((order, key, customer, ordered, shipped, n, a.prd_id, b.prd_id, n and n * (b.prd_cost - a.prd_cost)))
    assert want and rows(gold.products_changed_in_transit(table, more)) == expected(*want)


def test_cube_counts_each_total_anew(spark, sales, products, categories, customers_dim):
    country, version = {1: "Canada"}, {("a", 2023): "Bikes", ("a", 2024): "Parts"}
    lines = [r for r in sales.collect() if r.sls_order_dt]
    tagged = [(country.get(r.sls_cust_id), version.get((r.sls_prd_key, r.sls_order_dt.year)), r.sls_order_dt.year, r) for r in lines]
    want = set()
    for total in product((True, False), repeat=3):
        groups = {}
        for *key, r in tagged:
            groups.setdefault(tuple(None if t else k for t, k in zip(total, key)), []).append(r)
        for key, own in groups.items():
            amounts = [r.sls_sales for r in own if r.sls_sales is not None]
            distinct = (len({getattr(r, c) for r in own} - {None}) for c in ("sls_ord_num", "sls_cust_id"))
            want.add((*total, *key, sum(amounts) if amounts else None, *distinct, len(own)))
    found = [tuple(r) for r in reports.sales_cube(sales, products, categories, customers_dim).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert reports.sales_cube(sales.where("false"), products, categories, customers_dim).isEmpty()
