"""Analytical reports over the cleaned sales, product and customer tables.

Reports that need attributes from another table aggregate the order lines first, down to
one row per (attribute key, period), and join that much smaller table; the version
lookup of the sales fact is itself a function of (product key, order date), so category
reports never join individual lines. Windows run over already aggregated series whose
size is bounded by the calendar (months, years) or by the product catalogue.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions import dates
from tierhouse.operators import history
from tierhouse.operators.history import asc
from tierhouse.operators.joins import left_lookup
from tierhouse.plans.gold import (
    DIM_CUSTOMERS_SQL,
    FACT_SALES_SQL,
    dim_customers,
    dim_customers_from,
    with_versions,
)
from tierhouse.plans.silver import CLEAN_CATEGORIES_SQL, silver_table
from tierhouse.session import new_work_dir, resolve_as_of


def _sum_long(c: str):
    return F.sum(c).cast("long")


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Revenue, quantity, orders, customers and lines per calendar month of the order date.

    Orders and customers are counted apart from the sums and from each other, so that a task
    remembers only a month with one order number or one customer id, once each.
    """
    dated = sales.filter(F.col("sls_order_dt").isNotNull()).withColumn("order_month", dates.month_start("sls_order_dt"))
    sums = dated.groupBy("order_month").agg(
        F.sum("sls_sales").alias("revenue"), F.sum("sls_quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")
    )

    def distinct(key: str, name: str) -> DataFrame:
        return dated.select("order_month", key).distinct().groupBy("order_month").agg(F.count(key).alias(name))

    parts = [sums, distinct("sls_ord_num", "orders"), distinct("sls_cust_id", "customers")]
    months = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts).groupBy("order_month")
    return months.agg(*(_sum_long(c).alias(c) for c in ("revenue", "quantity", "orders", "customers", "lines")))


def running_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Cumulative revenue and the three-calendar-month moving average of the monthly series.

    The series has one row per month with sales, so its single-partition window is
    bounded by the calendar, not by the data volume.
    """
    idx = dates.month_index("order_month")
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = Window.orderBy(idx).rangeBetween(-2, 0)
    return monthly.select(
        "order_month",
        "revenue",
        F.sum("revenue").over(running).cast("long").alias("running_revenue"),
        F.avg("revenue").over(last3).cast("double").alias("moving_avg_3"),
    )


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One (cat, subcat) per product version id: the smallest pair among matches, NULLs last."""
    cats = categories.select(F.col("id").alias("__id"), "cat", "subcat").distinct()
    matched = products.select("prd_id", "cat_id").filter(F.col("prd_id").isNotNull()).join(
        cats, F.col("cat_id") == F.col("__id")
    )
    best = matched.groupBy(F.col("prd_id").alias("__pid")).agg(
        F.min(
            F.struct(
                F.col("cat").isNull().alias("cn"), F.col("cat").alias("cat"),
                F.col("subcat").isNull().alias("sn"), F.col("subcat").alias("subcat"),
            )
        ).alias("__c")
    )
    return best.select("__pid", F.col("__c.cat").alias("cat"), F.col("__c.subcat").alias("subcat"))


def _sales_by_key_and_date(sales: DataFrame, period_col, period_name: str) -> DataFrame:
    """Order lines reduced to one row per (product key, order date, period)."""
    return sales.groupBy(
        "sls_prd_key", "sls_order_dt", period_col.alias(period_name)
    ).agg(
        _sum_long("sls_sales").alias("revenue"),
        _sum_long("sls_quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def _with_category(reduced: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Attaches (cat, subcat) to lines already reduced to (product key, order date) grain."""
    out = with_versions(reduced, products, __version="sls_order_dt").withColumn("prd_id", F.col("__version.prd_id"))
    return left_lookup(out, product_categories(products, categories), ["prd_id"], ["__pid"])


def sales_by_category_year(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, quantity and lines per order year, category and subcategory."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    reduced = _sales_by_key_and_date(dated, F.year("sls_order_dt"), "order_year")
    tagged = _with_category(reduced, products, categories)
    return tagged.groupBy("order_year", "cat", "subcat").agg(
        _sum_long("revenue").alias("revenue"),
        _sum_long("quantity").alias("quantity"),
        _sum_long("lines").alias("lines"),
    )


def category_revenue_share(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all revenue (all order dates, NULL included)."""
    reduced = _sales_by_key_and_date(sales, F.lit(0), "__all")
    tagged = _with_category(reduced, products, categories)
    per_cat = tagged.groupBy("cat").agg(_sum_long("revenue").alias("revenue"))
    # One row per category: the whole-table window is bounded by the category list.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_cat.select("cat", "revenue", F.try_divide(F.col("revenue").cast("double"), total).alias("share"))


def category_month_revenue(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per category and calendar month of the order date."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    reduced = _sales_by_key_and_date(dated, F.trunc("sls_order_dt", "month"), "order_month")
    per_month = _with_category(reduced, products, categories).groupBy("cat", "order_month")
    return per_month.agg(F.coalesce(_sum_long("revenue"), F.lit(0)).alias("revenue"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first order and month since: how many of those customers ordered, and their share."""
    dated = sales.where("sls_cust_id is not null and sls_order_dt is not null")
    months = dated.select("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month")).distinct()
    first = months.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "sls_cust_id").groupBy("cohort_month", since).agg(F.count("*").alias("customers"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def product_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue less the cost of the product version valid on each order date, per product and order year.

    Lines without such a version, an amount or a quantity are left out of the sums and counted
    in ``uncosted_lines``.
    """
    dated = sales.where("sls_prd_key is not null and sls_order_dt is not null")
    # Lines are summed per product and day first, so that a hot product joins as few rows.
    known = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = dated.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum(F.when(known, F.col("sls_sales").cast("long"))).alias("amount"),
        F.sum(F.when(known, F.col("sls_quantity").cast("long"))).alias("pieces"),
        F.count_if(known).alias("known"),
        F.count("*").alias("lines"),
    )
    priced = with_versions(daily, products, version="sls_order_dt")
    found = F.col("version").isNotNull()
    sums = priced.groupBy("sls_prd_key", F.year("sls_order_dt").alias("order_year")).agg(
        F.sum(F.when(found, F.col("amount"))).alias("revenue"),
        F.sum(F.when(found, F.col("pieces") * F.col("version.prd_cost"))).alias("cost"),
        F.sum(F.col("lines") - F.when(found, F.col("known")).otherwise(0)).alias("uncosted_lines"),
    )
    margin = F.col("revenue") - F.col("cost")
    share = F.try_divide(margin.cast("double"), F.col("revenue"))
    return sums.select("sls_prd_key", "order_year", "revenue", "cost", margin.alias("margin"), share.alias("margin_share"), "uncosted_lines")


def customer_cohort_retention_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return customer_cohort_retention(silver_table(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


def product_margin_by_year_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return product_margin_by_year(*(silver_table(spark, root, t, as_of) for t in ("crm_sales_details", "crm_prd_info")))


def sales_by_country(sales: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Revenue, customers and lines per customer country and order year."""
    dated = sales.filter(F.col("sls_order_dt").isNotNull())
    per_customer = dated.groupBy(F.year("sls_order_dt").alias("order_year"), "sls_cust_id").agg(
        _sum_long("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    countries = customers_dim.select(F.col("cst_id").alias("__cid"), "country")
    tagged = left_lookup(per_customer, countries, ["sls_cust_id"], ["__cid"])
    return tagged.groupBy("order_year", "country").agg(
        _sum_long("revenue").alias("revenue"),
        F.count("sls_cust_id").alias("customers"),
        _sum_long("lines").alias("lines"),
    )


#: Columns of the sales cube and the names of their totals.
CUBE = {"country": "all_countries", "cat": "all_cats", "order_year": "all_years"}


def _cells(at: Column) -> Column:
    """The rows of the cube that a mix ``at`` of country, category and year counts in: its own and seven totals."""
    cells = []
    for total in itertools.product((False, True), repeat=len(CUBE)):
        marks = [F.lit(t).alias(name) for t, name in zip(total, CUBE.values())]
        cells.append(F.struct(*marks, *(F.when(F.lit(not t), at[c]).alias(c) for t, c in zip(total, CUBE))))
    return F.array(*cells)


def _distinct_in_cells(orders: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` in each row of the cube; each value's mixes are gathered once."""
    mixes = orders.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*CUBE)).alias("mixes"))
    cells = mixes.select(F.explode(F.array_distinct(F.flatten(F.transform("mixes", _cells)))).alias("cell"))
    return cells.groupBy("cell").agg(F.count("*").alias(name))


def sales_cube(sales: DataFrame, products: DataFrame, categories: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Sales for every mix of customer country, product category and order year, with totals over any of them.

    Orders and customers are counted anew in each total, since one may appear under several
    categories. ``all_*`` tells a total from an unknown value. Lines are first summed up for each order,
    customer and category. These sums are stored, as amounts, orders and customers are counted one after the other.
    """
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    lines = with_versions(dated, products, __version="sls_order_dt").select(
        "sls_ord_num", "sls_cust_id", "sls_sales", F.year("sls_order_dt").alias("order_year"), F.col("__version.prd_id").alias("prd_id")
    )
    tagged = left_lookup(lines, product_categories(products, categories), ["prd_id"], ["__pid"])
    per_order = tagged.groupBy("cat", "order_year", "sls_ord_num", "sls_cust_id").agg(
        _sum_long("sls_sales").alias("revenue"), F.count("*").alias("lines")
    )
    countries = customers_dim.select(F.col("cst_id").alias("__cid"), "country")
    path = f"{new_work_dir(sales.sparkSession, 'sales-cube')}/orders"
    left_lookup(per_order, countries, ["sls_cust_id"], ["__cid"]).write.parquet(path)
    orders = sales.sparkSession.read.parquet(path)

    amounts = [_sum_long(c).alias(c) for c in ("revenue", "lines")]
    sums = orders.groupBy(*CUBE).agg(*amounts).select(F.explode(_cells(F.struct(*CUBE))).alias("cell"), "revenue", "lines")
    parts = sums.unionByName(_distinct_in_cells(orders, "sls_ord_num", "orders"), allowMissingColumns=True)
    parts = parts.unionByName(_distinct_in_cells(orders, "sls_cust_id", "customers"), allowMissingColumns=True)
    distinct = [F.coalesce(_sum_long(c), F.lit(0)).alias(c) for c in ("orders", "customers")]
    return parts.groupBy("cell").agg(*amounts, *distinct).select(
        *(f"cell.{c}" for c in (*CUBE.values(), *CUBE)), "revenue", "orders", "customers", "lines"
    )


def product_year_revenue(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_prd_key").isNotNull())
        .groupBy("sls_prd_key", F.year("sls_order_dt").alias("order_year"))
        .agg(_sum_long("sls_sales").alias("revenue"))
    )


def top_products_by_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per order year (NULL revenue ranks last)."""
    per = product_year_revenue(sales)
    w = Window.partitionBy("order_year").orderBy(F.col("revenue").desc_nulls_last(), F.col("sls_prd_key").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("order_year", "rank", "sls_prd_key", "revenue")
    )


def customer_lifetime_summary(sales: DataFrame, as_of: str) -> DataFrame:
    """Per buying customer: first and last order, orders, lines, quantity, revenue, lifespan, recency.

    Lines are collapsed to (customer, order) first, so counting a customer's orders is a
    plain count instead of a distinct count over every line.
    """
    per_order = (
        sales.filter(F.col("sls_cust_id").isNotNull())
        .groupBy("sls_cust_id", "sls_ord_num")
        .agg(
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sls_quantity").alias("quantity"),
            F.sum("sls_sales").alias("revenue"),
        )
    )
    agg = per_order.groupBy("sls_cust_id").agg(
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.count("sls_ord_num").alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        _sum_long("quantity").alias("quantity"),
        _sum_long("revenue").alias("revenue"),
    )
    return agg.withColumns(
        {
            "lifespan_months": (dates.month_index("last_order") - dates.month_index("first_order")).cast("int"),
            "recency_days": F.datediff(dates.as_of_date(as_of), F.col("last_order")).cast("int"),
        }
    )


def product_yoy_performance(sales: DataFrame) -> DataFrame:
    """Yearly revenue per product against its previous year and its own average year."""
    per = product_year_revenue(sales)
    prev = per.select(
        F.col("sls_prd_key").alias("__pk"), (F.col("order_year") + 1).alias("__py"), F.col("revenue").alias("prev_revenue")
    )
    joined = per.join(prev, (per["sls_prd_key"] == prev["__pk"]) & (per["order_year"] == prev["__py"]), "left")
    # A product has one row per year, so this window is bounded by the calendar.
    avg = F.avg("revenue").over(Window.partitionBy("sls_prd_key")).cast("double")
    return joined.select(
        "sls_prd_key",
        "order_year",
        "revenue",
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).alias("change"),
        avg.alias("avg_revenue"),
    ).withColumn("above_avg", F.col("revenue") > F.col("avg_revenue"))


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, mean and longest order-to-ship days, and lines shipped early."""
    days = F.datediff(F.col("sls_ship_dt"), F.col("sls_order_dt"))
    return (
        sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
        .groupBy(dates.month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(days).cast("double").alias("avg_days"),
            F.max(days).cast("int").alias("max_days"),
            F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_shipments"),
        )
    )


def customer_age_profile(customers_dim: DataFrame, as_of: str) -> DataFrame:
    """Current customers per ten-year age band at the run date (NULL band for no birth date)."""
    age = dates.completed_years("bdate", dates.as_of_date(as_of))
    band = (F.floor(age / 10) * 10).cast("int")
    return customers_dim.groupBy(band.alias("band_start")).agg(F.count(F.lit(1)).alias("customers"))


COST_CHANGE_REST = ("prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Cost changes between consecutive versions of each (category, product key)."""
    versions = products.select(
        "cat_id", "prd_key", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"
    ).filter(F.col("cat_id").isNotNull() & F.col("prd_key").isNotNull()).distinct()
    order = [asc("prd_start_dt"), asc("prd_id")] + [asc(c) for c in COST_CHANGE_REST]
    with_prev = history.previous_in_order(versions, ["cat_id", "prd_key"], order, {"prev_cost": "prd_cost"})
    return with_prev.filter(
        F.col("prev_cost").isNotNull() & (F.col("prd_cost") != F.col("prev_cost"))
    ).select(
        "cat_id", "prd_key", "prd_id", "prd_start_dt", "prev_cost", "prd_cost",
        (F.col("prd_cost") - F.col("prev_cost")).cast("int").alias("change"),
    )


# ---- query entry points ----------------------------------------------------------------

def _s(spark, root, table, as_of):
    return silver_table(spark, root, table, as_of)


def monthly_sales_summary_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return monthly_sales_summary(_s(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


def running_monthly_revenue_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return running_monthly_revenue(monthly_sales_summary_from(spark, root, as_of))


def sales_by_category_year_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return sales_by_category_year(
        _s(spark, root, "crm_sales_details", as_of), _s(spark, root, "crm_prd_info", as_of), _s(spark, root, "erp_px_cat_g1v2", as_of)
    )


def category_revenue_share_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return category_revenue_share(
        _s(spark, root, "crm_sales_details", as_of), _s(spark, root, "crm_prd_info", as_of), _s(spark, root, "erp_px_cat_g1v2", as_of)
    )


def sales_by_country_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    dim = dim_customers(_s(spark, root, "crm_cust_info", as_of), _s(spark, root, "erp_cust_az12", as_of), _s(spark, root, "erp_loc_a101", as_of))
    return sales_by_country(_s(spark, root, "crm_sales_details", as_of), dim)


def sales_cube_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    tables = (silver_table(spark, root, t, as_of) for t in ("crm_sales_details", "crm_prd_info", "erp_px_cat_g1v2"))
    return sales_cube(*tables, dim_customers_from(spark, root, as_of))


def top_products_by_year_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return top_products_by_year(_s(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


def customer_lifetime_summary_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return customer_lifetime_summary(_s(spark, root, "crm_sales_details", as_of), as_of)


def product_yoy_performance_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return product_yoy_performance(_s(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


def shipping_lead_times_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return shipping_lead_times(_s(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


def customer_age_profile_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    dim = dim_customers(_s(spark, root, "crm_cust_info", as_of), _s(spark, root, "erp_cust_az12", as_of), _s(spark, root, "erp_loc_a101", as_of))
    return customer_age_profile(dim, as_of)


def product_cost_changes_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return product_cost_changes(_s(spark, root, "crm_prd_info", resolve_as_of(spark, as_of)))


# ---- Equivalent SQL (DuckDB), run instant 2025-01-01 ----------------------------------------

MONTHLY_SALES_SUMMARY_SQL = f"""
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       count(DISTINCT sls_ord_num) AS orders, count(DISTINCT sls_cust_id) AS customers, count(*) AS lines
FROM clean_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""

RUNNING_MONTHLY_REVENUE_SQL = f"""
WITH m AS ({MONTHLY_SALES_SUMMARY_SQL})
SELECT a.order_month, a.revenue,
       CAST((SELECT sum(b.revenue) FROM m b WHERE b.order_month <= a.order_month) AS BIGINT) AS running_revenue,
       (SELECT avg(b.revenue) FROM m b WHERE b.order_month <= a.order_month
          AND b.order_month >= a.order_month - INTERVAL 2 MONTH)::DOUBLE AS moving_avg_3
FROM m a
"""

_CATEGORY_OF_PRODUCT = f"""
SELECT prd_id, cat, subcat FROM (
  SELECT p.prd_id, k.cat, k.subcat,
         row_number() OVER (PARTITION BY p.prd_id ORDER BY k.cat ASC NULLS LAST, k.subcat ASC NULLS LAST) AS rn
  FROM clean_products p JOIN (SELECT DISTINCT id, cat, subcat FROM ({CLEAN_CATEGORIES_SQL})) k ON p.cat_id = k.id
  WHERE p.prd_id IS NOT NULL
) WHERE rn = 1
"""

SALES_BY_CATEGORY_YEAR_SQL = f"""
SELECT CAST(year(f.sls_order_dt) AS INTEGER) AS order_year, pc.cat, pc.subcat,
       CAST(sum(f.sls_sales) AS BIGINT) AS revenue, CAST(sum(f.sls_quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM ({FACT_SALES_SQL}) f LEFT JOIN ({_CATEGORY_OF_PRODUCT}) pc ON f.prd_id = pc.prd_id
WHERE f.sls_order_dt IS NOT NULL
GROUP BY 1, 2, 3
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (
  SELECT pc.cat, CAST(sum(f.sls_sales) AS BIGINT) AS revenue
  FROM ({FACT_SALES_SQL}) f LEFT JOIN ({_CATEGORY_OF_PRODUCT}) pc ON f.prd_id = pc.prd_id
  GROUP BY 1
)
SELECT cat, revenue, (revenue / sum(revenue) OVER ())::DOUBLE AS share FROM c
"""

SALES_BY_COUNTRY_SQL = f"""
SELECT CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, d.country,
       CAST(sum(s.sls_sales) AS BIGINT) AS revenue, count(DISTINCT s.sls_cust_id) AS customers, count(*) AS lines
FROM clean_sales s LEFT JOIN ({DIM_CUSTOMERS_SQL}) d ON d.cst_id = s.sls_cust_id
WHERE s.sls_order_dt IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_YEAR_SQL = f"""
SELECT order_year, CAST(rnk AS INTEGER) AS rank, sls_prd_key, revenue FROM (
  SELECT order_year, sls_prd_key, revenue,
         row_number() OVER (PARTITION BY order_year ORDER BY revenue DESC NULLS LAST, sls_prd_key COLLATE "binary" ASC) AS rnk
  FROM (
    SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, sls_prd_key, CAST(sum(sls_sales) AS BIGINT) AS revenue
    FROM clean_sales WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL GROUP BY 1, 2
  )
) WHERE rnk <= 10
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT sls_cust_id, min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order,
       count(DISTINCT sls_ord_num) AS orders, count(*) AS lines,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS revenue,
       CAST((year(max(sls_order_dt)) * 12 + month(max(sls_order_dt))) - (year(min(sls_order_dt)) * 12 + month(min(sls_order_dt))) AS INTEGER) AS lifespan_months,
       CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days
FROM clean_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
"""

PRODUCT_YOY_PERFORMANCE_SQL = f"""
WITH r AS (
  SELECT sls_prd_key, CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(sum(sls_sales) AS BIGINT) AS revenue
  FROM clean_sales WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL GROUP BY 1, 2
)
SELECT a.sls_prd_key, a.order_year, a.revenue, b.revenue AS prev_revenue, a.revenue - b.revenue AS change,
       (avg(a.revenue) OVER (PARTITION BY a.sls_prd_key))::DOUBLE AS avg_revenue,
       a.revenue > avg(a.revenue) OVER (PARTITION BY a.sls_prd_key) AS above_avg
FROM r a LEFT JOIN r b ON a.sls_prd_key = b.sls_prd_key AND a.order_year = b.order_year + 1
"""

SHIPPING_LEAD_TIMES_SQL = f"""
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt)::DOUBLE AS avg_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_shipments
FROM clean_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
"""

CUSTOMER_AGE_PROFILE_SQL = f"""
SELECT CAST(floor((2025 - year(bdate) - CASE WHEN month(bdate) > 1 OR day(bdate) > 1 THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) AS band_start,
       count(*) AS customers
FROM ({DIM_CUSTOMERS_SQL}) GROUP BY 1
"""

PRODUCT_COST_CHANGES_SQL = f"""
SELECT cat_id, prd_key, prd_id, prd_start_dt, prev_cost, prd_cost, CAST(prd_cost - prev_cost AS INTEGER) AS change FROM (
  SELECT *, lag(prd_cost) OVER (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
         prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS prev_cost
  FROM (SELECT DISTINCT cat_id, prd_key, prd_id, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
        FROM clean_products WHERE cat_id IS NOT NULL AND prd_key IS NOT NULL)
) WHERE prev_cost IS NOT NULL AND prd_cost <> prev_cost
"""
