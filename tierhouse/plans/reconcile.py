"""Referential checks, reconciliations and column profiles across the raw and cleaned tables.

Counting queries aggregate before they join: the large side is reduced to one row per
key with a partial (map-side) aggregate, so a hot key or a NULL key costs one row per
task before the shuffle, and the anti-join that follows only sees distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse import model
from tierhouse.functions import text
from tierhouse.operators.joins import anti_lookup
from tierhouse.plans.silver import (
    CLEAN_CATEGORIES_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_LOCATIONS_SQL,
    clean_table,
    silver_table,
)
from tierhouse.session import resolve_as_of
from tierhouse.sources import delimited
from tierhouse.sources.tables import read_table

SALES_RAW_COLUMNS = model.columns_of(model.BRONZE_SCHEMAS["crm_sales_details"])


def orphan_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids on order lines that match no cleaned customer (NULL included), with line counts."""
    counts = sales.groupBy("sls_cust_id").agg(F.count(F.lit(1)).alias("lines"))
    return anti_lookup(counts, customers, "sls_cust_id", "cst_id")


def orphan_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Product keys on order lines that match no cleaned product version (NULL included)."""
    counts = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("lines"))
    return anti_lookup(counts, products, "sls_prd_key", "prd_key")


def product_category_orphans(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of product versions that the ERP category list lacks, with version counts."""
    counts = products.groupBy("cat_id").agg(F.count(F.lit(1)).alias("versions"))
    return anti_lookup(counts, categories, "cat_id", "id")


def unmatched_erp_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer keys present on one side of the CRM/ERP boundary only.

    ``unknown_in_crm``: an ERP id matching no CRM key. ``no_demographics`` /
    ``no_location``: a CRM key with no ERP row in that table. Keys match on their
    trimmed form; the stored value is reported.
    """
    def keyed(df: DataFrame, col: str) -> DataFrame:
        return (
            df.select(F.col(col).alias("customer_key"))
            .filter(F.col("customer_key").isNotNull())
            .distinct()
            .withColumn("__m", text.matching_key("customer_key"))
        )

    crm = keyed(customers, "cst_key")
    demo = keyed(demographics, "cid")
    loc = keyed(locations, "cid")

    def missing(left: DataFrame, right: DataFrame, table: str, issue: str) -> DataFrame:
        keys = right.select(F.col("__m").alias("__r")).distinct()
        return (
            left.join(keys, left["__m"] == keys["__r"], "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(issue).alias("issue"), "customer_key")
        )

    return (
        missing(demo, crm, "erp_cust_az12", "unknown_in_crm")
        .unionByName(missing(loc, crm, "erp_loc_a101", "unknown_in_crm"))
        .unionByName(missing(crm, demo, "crm_cust_info", "no_demographics"))
        .unionByName(missing(crm, loc, "crm_cust_info", "no_location"))
    )


def sales_line_duplicates(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines delivered more than once (all nine columns equal, NULLs equal), with copies."""
    return (
        raw_sales.groupBy(*SALES_RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """One summary row per order number (NULL is one group).

    Lines are collapsed to (order, customer) first, so the distinct customer count is a
    plain count over a few rows per order.
    """
    per_customer = sales.groupBy("sls_ord_num", "sls_cust_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("sales"),
        F.min("sls_order_dt").alias("order_dt"),
        F.max("sls_ship_dt").alias("last_ship_dt"),
    )
    return per_customer.groupBy("sls_ord_num").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count("sls_cust_id").alias("customers"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("sales").cast("long").alias("sales"),
        F.min("order_dt").alias("order_dt"),
        F.max("last_ship_dt").alias("last_ship_dt"),
    )


def distinct_with_null(c: Column) -> Column:
    """Distinct values of a column counting NULL as one more value."""
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def order_customer_conflicts(raw_sales: DataFrame) -> DataFrame:
    """Orders whose raw lines name more than one customer (NULL counts as a value)."""
    return (
        raw_sales.groupBy("sls_ord_num")
        .agg(
            distinct_with_null(F.col("sls_cust_id")).cast("long").alias("customer_ids"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("customer_ids") > 1)
    )


def _unpivot(df: DataFrame, table: str, metrics: dict[str, list[str]], columns: list[str]) -> DataFrame:
    """Turns one aggregate row with ``<metric>__<column>`` fields into one row per column."""
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            *[F.col(f"{m}__{c}").alias(m) for m in metrics],
        )
        for c in columns
    ]
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def oversized_values(tables: dict[str, DataFrame], max_len: int = model.MAX_TEXT_LENGTH) -> DataFrame:
    """String columns holding values longer than ``max_len`` code points, per raw table.

    One aggregate per table measures every string column in a single scan.
    """
    out = None
    for table, df in tables.items():
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not strings:
            continue
        aggs = []
        for c in strings:
            n = F.length(F.col(c))
            aggs += [F.count_if(n > max_len).alias(f"n_values__{c}"), F.max(n).alias(f"max_length__{c}")]
        part = _unpivot(df.agg(*aggs), table, {"n_values": [], "max_length": []}, strings)
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("n_values") > 0).select(
        "table_name", "column_name", F.col("n_values").cast("long"), F.col("max_length").cast("int")
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    Each column is read and reduced to its values on its own, so that a task remembers the values of one column only.
    """
    parts = []
    for table, df in tables.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                values.agg(
                    F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                    F.count("value").alias("distinct_values"),
                ).select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    *(F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ("rows", "nulls", "distinct_values")),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def silver_row_reconciliation(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Raw and cleaned row counts per table, and the rows cleaning dropped."""
    parts = []
    for table in model.RAW_TABLES:
        for side, frames in (("bronze", bronze), ("silver", silver)):
            parts.append(
                frames[table].agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(table).alias("table_name"), F.lit(side).alias("side"), "n"
                )
            )
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return (
        counts.groupBy("table_name")
        .agg(
            F.sum(F.when(F.col("side") == "bronze", F.col("n"))).cast("long").alias("bronze_rows"),
            F.sum(F.when(F.col("side") == "silver", F.col("n"))).cast("long").alias("silver_rows"),
        )
        .withColumn("dropped", F.col("bronze_rows") - F.col("silver_rows"))
    )


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: how many rows ``new`` adds to and removes from ``old``, copies counted.

    Rows are equal when all columns are, NULL equal to NULL. Both sides are counted in one
    aggregate over the whole row, so copies are reduced before the shuffle.
    """
    marked = old.select("*", F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        new.select("*", F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    copies = marked.groupBy(*old.columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    counts = copies.agg(
        total("__old").alias("old_rows"), total("__new").alias("new_rows"), total(F.least("__old", "__new")).alias("unchanged")
    )
    return counts.select("*", (F.col("new_rows") - F.col("unchanged")).alias("added"), (F.col("old_rows") - F.col("unchanged")).alias("removed"))


def delivery_changes(loaded: dict[str, DataFrame], lines: DataFrame, as_of: str) -> DataFrame:
    """What a delivery of feed lines would change in each cleaned table if it replaced the ``loaded`` raw tables.

    A short or broken delivery shows up as many removed rows before anything is overwritten. A
    feed that the delivery lacks would leave its table empty.
    """
    headers = delimited.header_ids(lines)
    files = {feed.table: feed.file_path for feed in model.FEEDS}
    out = None
    for table in model.RAW_TABLES:
        if files[table] in headers:
            delivered = delimited.good_rows(delimited.parse_feed(lines, table, headers), table)
        else:
            delivered = loaded[table].limit(0)
        old, new = (clean_table(raw, table, as_of).drop(model.LOAD_STAMP) for raw in (loaded[table], delivered))
        part = row_changes(old, new).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---- query entry points ----------------------------------------------------------------

def _silver(spark, root, table, as_of=None):
    return silver_table(spark, root, table, resolve_as_of(spark, as_of))


def orphan_sales_customers_from(spark: SparkSession, root: str) -> DataFrame:
    return orphan_sales_customers(_silver(spark, root, "crm_sales_details"), _silver(spark, root, "crm_cust_info"))


def orphan_sales_products_from(spark: SparkSession, root: str) -> DataFrame:
    return orphan_sales_products(_silver(spark, root, "crm_sales_details"), _silver(spark, root, "crm_prd_info"))


def product_category_orphans_from(spark: SparkSession, root: str) -> DataFrame:
    return product_category_orphans(_silver(spark, root, "crm_prd_info"), _silver(spark, root, "erp_px_cat_g1v2"))


def unmatched_erp_customers_from(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_erp_customers(
        _silver(spark, root, "crm_cust_info"), _silver(spark, root, "erp_cust_az12"), _silver(spark, root, "erp_loc_a101")
    )


def sales_line_duplicates_from(spark: SparkSession, root: str) -> DataFrame:
    return sales_line_duplicates(read_table(spark, root, "crm_sales_details"))


def order_totals_from(spark: SparkSession, root: str) -> DataFrame:
    return order_totals(_silver(spark, root, "crm_sales_details"))


def order_customer_conflicts_from(spark: SparkSession, root: str) -> DataFrame:
    return order_customer_conflicts(read_table(spark, root, "crm_sales_details"))


def oversized_values_from(spark: SparkSession, root: str) -> DataFrame:
    return oversized_values({t: read_table(spark, root, t) for t in model.RAW_TABLES})


def bronze_column_profile_from(spark: SparkSession, root: str) -> DataFrame:
    return column_profile({t: read_table(spark, root, t) for t in model.RAW_TABLES})


def delivery_changes_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    loaded = {t: read_table(spark, root, t) for t in model.RAW_TABLES}
    return delivery_changes(loaded, read_table(spark, root, "extract_lines"), resolve_as_of(spark, as_of))


def silver_row_reconciliation_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    bronze = {t: read_table(spark, root, t) for t in model.RAW_TABLES}
    silver = {t: silver_table(spark, root, t, as_of) for t in model.RAW_TABLES}
    return silver_row_reconciliation(bronze, silver)


# ---- Equivalent SQL (DuckDB), run instant 2025-01-01 ----------------------------------------

ORPHAN_SALES_CUSTOMERS_SQL = f"""
SELECT sls_cust_id, count(*) AS lines FROM clean_sales s
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS_SQL}) c WHERE c.cst_id = s.sls_cust_id)
GROUP BY sls_cust_id
"""
ORPHAN_SALES_PRODUCTS_SQL = """
SELECT sls_prd_key, count(*) AS lines FROM clean_sales s
WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.prd_key = s.sls_prd_key)
GROUP BY sls_prd_key
"""
PRODUCT_CATEGORY_ORPHANS_SQL = f"""
SELECT cat_id, count(*) AS versions FROM clean_products p
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_CATEGORIES_SQL}) k WHERE k.id = p.cat_id)
GROUP BY cat_id
"""
UNMATCHED_ERP_CUSTOMERS_SQL = f"""
WITH c AS (SELECT DISTINCT cst_key FROM ({CLEAN_CUSTOMERS_SQL}) WHERE cst_key IS NOT NULL),
d AS (SELECT DISTINCT cid FROM clean_demographics WHERE cid IS NOT NULL),
l AS (SELECT DISTINCT cid FROM ({CLEAN_LOCATIONS_SQL}) WHERE cid IS NOT NULL)
SELECT 'erp_cust_az12' AS table_name, 'unknown_in_crm' AS issue, cid AS customer_key FROM d
  WHERE trim(cid, ' ') NOT IN (SELECT trim(cst_key, ' ') FROM c)
UNION ALL
SELECT 'erp_loc_a101', 'unknown_in_crm', cid FROM l WHERE trim(cid, ' ') NOT IN (SELECT trim(cst_key, ' ') FROM c)
UNION ALL
SELECT 'crm_cust_info', 'no_demographics', cst_key FROM c WHERE trim(cst_key, ' ') NOT IN (SELECT trim(cid, ' ') FROM d)
UNION ALL
SELECT 'crm_cust_info', 'no_location', cst_key FROM c WHERE trim(cst_key, ' ') NOT IN (SELECT trim(cid, ' ') FROM l)
"""
SALES_LINE_DUPLICATES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""
ORDER_TOTALS_SQL = """
SELECT sls_ord_num, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales,
       min(sls_order_dt) AS order_dt, max(sls_ship_dt) AS last_ship_dt
FROM clean_sales GROUP BY sls_ord_num
"""
ORDER_CUSTOMER_CONFLICTS_SQL = """
SELECT sls_ord_num,
       CAST(count(DISTINCT sls_cust_id) + max(CASE WHEN sls_cust_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS customer_ids,
       count(*) AS lines
FROM crm_sales_details GROUP BY sls_ord_num
HAVING count(DISTINCT sls_cust_id) + max(CASE WHEN sls_cust_id IS NULL THEN 1 ELSE 0 END) > 1
"""


def _per_column_sql(select_for_column) -> str:
    parts = []
    for table, ddl in model.BRONZE_SCHEMAS.items():
        for spec in ddl.split(","):
            name, kind = spec.strip().split(" ")[:2]
            parts.append(select_for_column(table, name, kind))
    return "\nUNION ALL\n".join(p for p in parts if p)


OVERSIZED_VALUES_SQL = "SELECT * FROM (" + _per_column_sql(
    lambda t, c, k: (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE length({c}) > 50) AS BIGINT) AS n_values, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
    ) if k == "STRING" else None
) + ") WHERE n_values > 0"

BRONZE_COLUMN_PROFILE_SQL = _per_column_sql(
    lambda t, c, k: (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
    )
)

SILVER_ROW_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, (SELECT count(*) FROM ({sql})) AS silver_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM ({sql})) AS dropped"
    for t, sql in (
        ("crm_cust_info", CLEAN_CUSTOMERS_SQL),
        ("crm_prd_info", "FROM clean_products"),
        ("crm_sales_details", "FROM clean_sales"),
        ("erp_cust_az12", "FROM clean_demographics"),
        ("erp_loc_a101", CLEAN_LOCATIONS_SQL),
        ("erp_px_cat_g1v2", CLEAN_CATEGORIES_SQL),
    )
)
