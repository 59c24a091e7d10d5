"""Incremental loads: merge a new feed delivery into stored tables.

Sales are insert-only: the delivery's distinct rows that the table does not hold yet are
appended as a new part, so the existing table is never rewritten and applying the same
delivery again adds nothing. Customers are upserted: only customer ids named by the
delivery are recomputed (from their stored raw versions plus the delivered ones) and
swapped into the cleaned table, so the result equals cleaning all versions at once; the
cleaned table is kept in hash buckets of the customer id, and only the buckets holding a
delivered id are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import model
from tierhouse.plans import silver
from tierhouse.session import new_work_dir, resolve_as_of
from tierhouse.sources import delimited
from tierhouse.sources.store import LayerStore
from tierhouse.sources.tables import read_table, table_path

SALES_COLUMNS = model.columns_of(model.BRONZE_SCHEMAS["crm_sales_details"])
CUSTOMER_COLUMNS = model.columns_of(model.BRONZE_SCHEMAS["crm_cust_info"])


def _same_row(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_distinct_rows(existing: DataFrame, delivery: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct delivery rows equal to no existing row (all columns equal, NULL equal to NULL).

    Stored rows are first reduced to those the delivery repeats, which costs no shuffle of the
    stored table while the delivery is small enough for Spark to broadcast.
    """
    incoming = delivery.select(*columns).distinct()
    stored = existing.select(*columns)
    present = stored.join(incoming, _same_row(stored, incoming, columns), "left_semi").distinct()
    return incoming.join(present, _same_row(incoming, present, columns), "left_anti")


def quarantine(store: LayerStore, rejects: DataFrame, table: str) -> None:
    """Adds the rejected lines that the quarantine does not hold yet."""
    if store.exists("quarantine", table):
        rejects = rejects.join(store.read("quarantine", table).select("line_id"), "line_id", "left_anti").select(rejects.columns)
        if rejects.isEmpty():
            return
    store.append_rows(rejects, "quarantine", table)


def merge_sales(store: LayerStore, delivery_lines: DataFrame) -> int:
    """Appends the delivery's new order lines to ``bronze.crm_sales_details``; returns rows added.

    A delivery without a sales file changes nothing.
    """
    table = "crm_sales_details"
    try:
        parsed = delimited.parse_feed(delivery_lines, table)
    except delimited.FeedMissing:
        return 0
    quarantine(store, delimited.rejected_rows(parsed), f"{table}_delivery")
    existing = store.read(model.BRONZE, table)
    added = new_distinct_rows(existing, delimited.good_rows(parsed, table), SALES_COLUMNS)
    path = store.write_version(added, model.BRONZE, table)
    n = store.spark.read.parquet(path).count()
    if n:
        store.commit(model.BRONZE, table, path, {"added": n}, keep_parts=True)
    return n


def refreshed_customers(stored_raw: DataFrame, delivered_raw: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """The customer ids a delivery names, and their cleaned rows after it.

    For each named id the newest of its stored and delivered raw versions is cleaned
    afresh; ids the delivery does not name are untouched.
    """
    touched = delivered_raw.select("cst_id").filter(F.col("cst_id").isNotNull()).distinct()
    candidates = stored_raw.join(touched, "cst_id", "left_semi").unionByName(delivered_raw.select(*CUSTOMER_COLUMNS))
    return touched, silver.clean_customers(candidates, as_of)


# Bucket count of the cleaned customer table; None keeps the table's own or the session default.
CUSTOMER_BUCKETS: int | None = None


def merge_customers(
    store: LayerStore, delivery_lines: DataFrame, as_of: str, buckets: int | None = CUSTOMER_BUCKETS
) -> None:
    """Upserts a customer delivery into ``silver.crm_cust_info`` and keeps its raw versions.

    The silver table is stored in hash buckets of ``cst_id``; only buckets holding a
    delivered id are rewritten. A delivery without a customer file changes nothing.
    """
    table = "crm_cust_info"
    try:
        parsed = delimited.parse_feed(delivery_lines, table)
    except delimited.FeedMissing:
        return
    quarantine(store, delimited.rejected_rows(parsed), f"{table}_delivery")
    merge_customer_rows(store, delimited.good_rows(parsed, table), as_of, buckets)


def merge_customer_rows(store: LayerStore, delivered: DataFrame, as_of: str, buckets: int | None = CUSTOMER_BUCKETS) -> None:
    """Upserts raw customer records, new or old, and adds them to the stored raw versions.

    The raw versions are stored last, so that a run that stopped in between can be repeated.
    """
    table = "crm_cust_info"
    stored_raw = store.read_table(model.BRONZE, table, model.bronze_schema(table))
    touched, refreshed = refreshed_customers(stored_raw, delivered, as_of)
    store.upsert_bucketed(refreshed, touched, model.SILVER, table, "cst_id", buckets, info={"as_of": as_of})
    new_raw = new_distinct_rows(stored_raw, delivered, CUSTOMER_COLUMNS)
    store.append_rows(new_raw, model.BRONZE, table)


def merge_sales_extract_from(spark: SparkSession, root: str) -> DataFrame:
    """The raw sales table of ``root`` after merging the sales delivery of its feed lines."""
    store = LayerStore(spark, new_work_dir(spark, "warehouse"), register=False)
    store.adopt(model.BRONZE, "crm_sales_details", table_path(root, "crm_sales_details"))
    merge_sales(store, read_table(spark, root, "extract_lines"))
    return store.read(model.BRONZE, "crm_sales_details").select(*SALES_COLUMNS)


def merge_customer_extract_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The cleaned customer table of ``root`` after upserting the customer delivery."""
    as_of = resolve_as_of(spark, as_of)
    store = LayerStore(spark, new_work_dir(spark, "warehouse"), register=False)
    store.adopt(model.BRONZE, "crm_cust_info", table_path(root, "crm_cust_info"))
    current = silver.clean_customers(store.read(model.BRONZE, "crm_cust_info"), as_of)
    store.replace_bucketed(current, model.SILVER, "crm_cust_info", "cst_id", CUSTOMER_BUCKETS)
    merge_customers(store, read_table(spark, root, "extract_lines"), as_of)
    return store.read_table(model.SILVER, "crm_cust_info", model.SILVER_SCHEMAS["crm_cust_info"])


# ---- Equivalent SQL (DuckDB) -----------------------------------------------------------------

_VALID = {
    "BIGINT": "regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL",
    "INT": "regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL",
    "DATE": "regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({f} AS DATE) IS NOT NULL",
    "TIMESTAMP_NTZ": "(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({f} AS DATE) IS NOT NULL) OR "
    "(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "AND TRY_CAST({f} AS TIMESTAMP) IS NOT NULL)",
}
_DUCK_TYPE = {"BIGINT": "BIGINT", "INT": "INTEGER", "DATE": "DATE", "TIMESTAMP_NTZ": "TIMESTAMP", "STRING": "VARCHAR"}


def delivered_rows_sql(table: str) -> str:
    """DuckDB SQL for the well-formed, typed data lines of one feed in ``extract_lines``."""
    feed = next(f for f in model.FEEDS if f.table == table)
    specs = [s.strip().split(" ")[:2] for s in model.BRONZE_SCHEMAS[table].split(",")]
    checks, cols = [f"len(parts) = {len(specs)}"], []
    for i, (name, kind) in enumerate(specs, start=1):
        f = f"parts[{i}]"
        if kind != "STRING":
            checks.append(f"({f} = '' OR ({_VALID[kind].format(f=f)}))")
        cols.append(f"TRY_CAST(nullif({f}, '') AS {_DUCK_TYPE[kind]}) AS {name}")
    return f"""
    SELECT {', '.join(cols)} FROM (
      SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM extract_lines
      WHERE file_path = '{feed.file_path}'
        AND line_id > (SELECT min(line_id) FROM extract_lines WHERE file_path = '{feed.file_path}')
    ) WHERE coalesce({' AND '.join(checks)}, false)
    """


MERGE_SALES_EXTRACT_SQL = f"""
SELECT * FROM crm_sales_details
UNION ALL
(SELECT DISTINCT * FROM ({delivered_rows_sql('crm_sales_details')})
 EXCEPT
 SELECT * FROM crm_sales_details)
"""

MERGE_CUSTOMER_EXTRACT_SQL = silver.CLEAN_CUSTOMERS_SQL.replace(
    "FROM crm_cust_info WHERE cst_id IS NOT NULL",
    f"FROM (SELECT * FROM crm_cust_info UNION ALL {delivered_rows_sql('crm_cust_info')}) WHERE cst_id IS NOT NULL",
)
