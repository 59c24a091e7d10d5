"""Gold model: customer and product dimensions and the sales fact, built from cleaned tables.

Each lookup side is first reduced to one row per join key (its rule for picking among
several matches applied as a partial aggregate or rank-1 window), so the joins never
multiply rows of the larger side. Order lines meet the whole timeline of their product and
pick the version of their date from it, so they are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import dates, text
from tierhouse.operators import history
from tierhouse.operators.history import asc, desc
from tierhouse.operators.joins import left_lookup
from tierhouse.plans.silver import (
    CLEAN_CATEGORIES_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_LOCATIONS_SQL,
    silver_table,
)
from tierhouse.plans.versions import CUSTOMER_HISTORY_SQL, customer_history
from tierhouse.session import resolve_as_of
from tierhouse.sources.tables import read_table

CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
]


def best_demographics(demographics: DataFrame) -> DataFrame:
    """One demographics row per trimmed customer key: latest birth date (NULL last), then gender."""
    df = demographics.select(text.matching_key("cid").alias("__key"), "bdate", "gen").filter(F.col("__key").isNotNull())
    return history.latest_per_key(df.distinct(), ["__key"], [desc("bdate", nulls_first=False), asc("gen")])


def best_locations(locations: DataFrame) -> DataFrame:
    """One location per trimmed customer key: the smallest country value."""
    df = locations.select(text.matching_key("cid").alias("__key"), "cntry").filter(F.col("__key").isNotNull())
    return df.groupBy("__key").agg(F.min("cntry").alias("country"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Each current customer with ERP birth date, ERP gender and country (NULL when unmatched)."""
    base = customers.select(*CUSTOMER_COLUMNS).withColumn("__ckey", text.matching_key("cst_key"))
    demo = best_demographics(demographics).select(F.col("__key").alias("__dkey"), "bdate", F.col("gen").alias("erp_gen"))
    loc = best_locations(locations).select(F.col("__key").alias("__lkey"), "country")
    out = left_lookup(base, demo, ["__ckey"], ["__dkey"])
    out = left_lookup(out, loc, ["__ckey"], ["__lkey"])
    return out.select(*CUSTOMER_COLUMNS, "bdate", "erp_gen", "country")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The open version of every product key with its ERP category attributes.

    Every distinct category row whose id equals the version's category id is attached;
    a version without a match keeps NULL attributes.
    """
    current = products.filter(F.col("prd_end_dt").isNull() & F.col("prd_key").isNotNull()).select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"
    )
    cats = categories.select(F.col("id").alias("__id"), "cat", "subcat", "maintenance").distinct()
    joined = current.join(cats, current["cat_id"] == cats["__id"], "left").drop("__id")
    return joined


def product_timelines(products: DataFrame) -> DataFrame:
    """One row per product key: ``__k`` and its ``__versions``, latest start first.

    Of versions valid over the same days only the one with the smallest id (NULL last), then the
    lowest cost, is kept, so the calendar bounds a timeline however many rows a key has.
    """
    usable = F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()
    best = F.min(F.struct(F.col("prd_id").isNull().alias("no_id"), "prd_id", "prd_cost")).alias("best")
    spans = products.where(usable).groupBy(F.col("prd_key").alias("__k"), "prd_start_dt", "prd_end_dt").agg(best)
    version = F.struct(
        (-F.unix_date("prd_start_dt")).alias("latest_first"), "best.no_id", "best.prd_id", "best.prd_cost",
        F.col("prd_start_dt").alias("start"), F.col("prd_end_dt").alias("end"),
    )
    return spans.groupBy("__k").agg(F.array_sort(F.collect_list(version)).alias("__versions"))


def with_versions(lines: DataFrame, products: DataFrame, **days: str) -> DataFrame:
    """``lines`` with the product version valid on each of ``days`` (new column=date column), as a struct.

    Valid means start <= day and (open or day <= end); among several the latest start wins, then
    the smallest version id (NULL last), then the lowest cost. NULL where no version is valid. Lines are
    read once: each meets the whole timeline of its product, which Spark broadcasts while
    the catalogue is small, and otherwise joins in pieces where a product is hot.
    """
    joined = left_lookup(lines, product_timelines(products), ["sls_prd_key"], ["__k"])

    def on(day: str) -> Column:
        valid = lambda v: (v["start"] <= F.col(day)) & (v["end"].isNull() | (F.col(day) <= v["end"]))
        return F.get(F.filter("__versions", valid), F.lit(0))

    return joined.withColumns({name: on(day) for name, day in days.items()}).drop("__versions")


def known_customer_ids(customers: DataFrame) -> DataFrame:
    ids = customers.select(F.col("cst_id").alias("__cid")).filter(F.col("__cid").isNotNull()).distinct()
    return ids.withColumn("__found", F.lit(True))


FACT_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "prd_id", "sls_cust_id", "customer_found", "sls_order_dt",
    "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]
FACT_SCHEMA = (
    "sls_ord_num STRING, sls_prd_key STRING, prd_id BIGINT, sls_cust_id BIGINT, customer_found BOOLEAN, sls_order_dt DATE, "
    "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT"
)


def fact_month() -> Column:
    """The slice of the stored fact that holds a line: its order month, 0 without a date."""
    return F.coalesce(dates.month_index("sls_order_dt"), F.lit(0))


def attach_dimensions(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``lines`` with ``prd_id``, the version valid on the order date, and ``customer_found``."""
    out = with_versions(lines, products, __version="sls_order_dt").withColumn("prd_id", F.col("__version.prd_id"))
    out = left_lookup(out, known_customer_ids(customers), ["sls_cust_id"], ["__cid"])
    return out.withColumn("customer_found", F.coalesce(F.col("__found"), F.lit(False))).drop("__version", "__found")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleaned order line with its valid product version and a known-customer flag."""
    return attach_dimensions(sales, products, customers).select(*FACT_COLUMNS)


def products_changed_in_transit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product got a new version between order and shipping, with the change in cost.

    Explains margins that miss the plan: the goods were sold at one cost and left at another.
    """
    moving = sales.where("sls_ship_dt > sls_order_dt")
    found = with_versions(moving, products, __ordered="sls_order_dt", __shipped="sls_ship_dt")
    change = F.col("sls_quantity").cast("long") * (F.col("__shipped.prd_cost").cast("long") - F.col("__ordered.prd_cost"))
    return found.where("__ordered.start <> __shipped.start").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_quantity",
        F.col("__ordered.prd_id").alias("ordered_prd_id"), F.col("__shipped.prd_id").alias("shipped_prd_id"),
        change.alias("cost_change"),
    )


def customer_dimension_history(history_rows: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension as a type-2 history: every version with ERP attributes.

    Each cleaned customer version (with its validity dates and current flag) gets the ERP
    birth date, gender and country matched on its own business key, by the same rules as
    the current-record dimension, so facts can be attributed to the version valid on
    their date.
    """
    base = history_rows.withColumn("__ckey", text.matching_key("cst_key"))
    demo = best_demographics(demographics).select(F.col("__key").alias("__dkey"), "bdate", F.col("gen").alias("erp_gen"))
    loc = best_locations(locations).select(F.col("__key").alias("__lkey"), "country")
    out = left_lookup(base, demo, ["__ckey"], ["__dkey"])
    out = left_lookup(out, loc, ["__ckey"], ["__lkey"])
    return out.select(*[c for c in history_rows.columns], "bdate", "erp_gen", "country")


# ---- query entry points ----------------------------------------------------------------

def dim_customers_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return dim_customers(
        silver_table(spark, root, "crm_cust_info", as_of),
        silver_table(spark, root, "erp_cust_az12", as_of),
        silver_table(spark, root, "erp_loc_a101", as_of),
    )


def dim_products_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return dim_products(silver_table(spark, root, "crm_prd_info", as_of), silver_table(spark, root, "erp_px_cat_g1v2", as_of))


def customer_dimension_history_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return customer_dimension_history(
        customer_history(read_table(spark, root, "crm_cust_info")),
        silver_table(spark, root, "erp_cust_az12", as_of),
        silver_table(spark, root, "erp_loc_a101", as_of),
    )


def fact_sales_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return fact_sales(
        silver_table(spark, root, "crm_sales_details", as_of),
        silver_table(spark, root, "crm_prd_info", as_of),
        silver_table(spark, root, "crm_cust_info", as_of),
    )


def products_changed_in_transit_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return products_changed_in_transit(*(silver_table(spark, root, t, as_of) for t in ("crm_sales_details", "crm_prd_info")))


# ---- Equivalent SQL (DuckDB), run instant 2025-01-01 ----------------------------------------

DIM_CUSTOMERS_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}),
d AS (
  SELECT k, bdate, gen FROM (
    SELECT k, bdate, gen, row_number() OVER (PARTITION BY k ORDER BY bdate DESC NULLS LAST, gen ASC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT trim(cid, ' ') AS k, bdate, gen FROM clean_demographics WHERE cid IS NOT NULL)
  ) WHERE rn = 1
),
l AS (SELECT trim(cid, ' ') AS k, min(cntry) AS country FROM ({CLEAN_LOCATIONS_SQL}) WHERE cid IS NOT NULL GROUP BY 1)
SELECT c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gndr, c.cst_create_date,
       d.bdate, d.gen AS erp_gen, l.country
FROM c LEFT JOIN d ON trim(c.cst_key, ' ') = d.k LEFT JOIN l ON trim(c.cst_key, ' ') = l.k
"""

DIM_PRODUCTS_SQL = f"""
WITH p AS (FROM clean_products),
k AS (SELECT DISTINCT id, cat, subcat, maintenance FROM ({CLEAN_CATEGORIES_SQL}))
SELECT p.prd_id, p.cat_id, p.prd_key, p.prd_nm, p.prd_cost, p.prd_line, p.prd_start_dt, k.cat, k.subcat, k.maintenance
FROM p LEFT JOIN k ON p.cat_id = k.id
WHERE p.prd_end_dt IS NULL AND p.prd_key IS NOT NULL
"""

FACT_SALES_SQL = f"""
WITH s AS (SELECT * FROM clean_sales),
p AS (FROM clean_products),
c AS (SELECT DISTINCT cst_id FROM ({CLEAN_CUSTOMERS_SQL})),
pairs AS (SELECT DISTINCT sls_prd_key AS k, sls_order_dt AS d FROM s WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL),
best AS (
  SELECT k, d, prd_id FROM (
    SELECT pairs.k, pairs.d, p.prd_id,
           row_number() OVER (PARTITION BY pairs.k, pairs.d ORDER BY p.prd_start_dt DESC, p.prd_id ASC NULLS LAST) AS rn
    FROM pairs JOIN p ON p.prd_key = pairs.k
    WHERE p.prd_start_dt <= pairs.d AND (p.prd_end_dt IS NULL OR pairs.d <= p.prd_end_dt)
  ) WHERE rn = 1
)
SELECT s.sls_ord_num, s.sls_prd_key, best.prd_id, s.sls_cust_id, (c.cst_id IS NOT NULL) AS customer_found,
       s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt, s.sls_sales, s.sls_quantity, s.sls_price
FROM s LEFT JOIN best ON s.sls_prd_key = best.k AND s.sls_order_dt = best.d
LEFT JOIN c ON s.sls_cust_id = c.cst_id
"""

CUSTOMER_DIMENSION_HISTORY_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
d AS (
  SELECT k, bdate, gen FROM (
    SELECT k, bdate, gen, row_number() OVER (PARTITION BY k ORDER BY bdate DESC NULLS LAST, gen ASC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT trim(cid, ' ') AS k, bdate, gen FROM clean_demographics WHERE cid IS NOT NULL)
  ) WHERE rn = 1
),
l AS (SELECT trim(cid, ' ') AS k, min(cntry) AS country FROM ({CLEAN_LOCATIONS_SQL}) WHERE cid IS NOT NULL GROUP BY 1)
SELECT h.*, d.bdate, d.gen AS erp_gen, l.country
FROM h LEFT JOIN d ON trim(h.cst_key, ' ') = d.k LEFT JOIN l ON trim(h.cst_key, ' ') = l.k
"""
