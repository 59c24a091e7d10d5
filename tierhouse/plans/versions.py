"""Customer version history (a type-2 view of the raw customer records) and point-in-time views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators import history
from tierhouse.operators.history import asc, desc
from tierhouse.plans.silver import CUSTOMER_TIES, tidy_customers
from tierhouse.sources.tables import read_table

DEFAULT_SNAPSHOT_DATE = "2022-06-30"

HISTORY_COLUMNS = [
    "cst_id", "version_no", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
    "valid_from", "valid_to", "is_current",
]


def customer_history(raw: DataFrame) -> DataFrame:
    """Every distinct raw version per customer id, cleaned, numbered, with validity dates.

    Versions run from the oldest create date (NULL first) to the newest; ties are ordered
    so that the last version is the one the current-record job keeps. ``valid_to`` is
    the day before the next version starts (NULL for the last, or when that start is
    NULL); ``is_current`` marks the last version.
    """
    versions = raw.filter(F.col("cst_id").isNotNull()).distinct()
    order = [asc("cst_create_date")] + [desc(c, nulls_first=False) for c in CUSTOMER_TIES]
    seq = history.sequence_within_key(
        versions, ["cst_id"], order, next_values={"__next_from": "cst_create_date"},
        position="version_no", is_last="is_current",
    )
    out = tidy_customers(seq).withColumns(
        {
            "valid_from": F.col("cst_create_date"),
            "valid_to": F.date_sub(F.col("__next_from"), 1),
        }
    )
    return out.select(*HISTORY_COLUMNS)


def customer_snapshot(history_rows: DataFrame, on_date: str) -> DataFrame:
    """Each customer's version valid on ``on_date`` (the highest-numbered if several)."""
    day = F.lit(on_date).cast("date")
    valid = history_rows.filter(
        (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    )
    best = history.latest_per_key(valid, ["cst_id"], [desc("version_no")])
    return best.select(
        "cst_id", "version_no", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "valid_from"
    )


def customer_history_from(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(read_table(spark, root, "crm_cust_info"))


def customer_snapshot_as_of_from(spark: SparkSession, root: str, on_date: str = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    return customer_snapshot(customer_history_from(spark, root), on_date)


_CLEANED = """
cst_key,
trim(cst_firstname, ' ') AS cst_firstname,
trim(cst_lastname, ' ') AS cst_lastname,
CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr
"""

# Equivalent SQL (DuckDB) for the version history and the snapshot on 2022-06-30.
CUSTOMER_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
o AS (
  SELECT *,
    row_number() OVER w AS version_no,
    lead(cst_create_date) OVER w AS next_from,
    count(*) OVER (PARTITION BY cst_id) AS n
  FROM v
  WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST, cst_key DESC NULLS LAST,
               cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
               cst_gndr DESC NULLS LAST)
)
SELECT cst_id, CAST(version_no AS INTEGER) AS version_no, {_CLEANED},
       cst_create_date AS valid_from, next_from - 1 AS valid_to, version_no = n AS is_current
FROM o
"""

CUSTOMER_SNAPSHOT_AS_OF_SQL = f"""
SELECT cst_id, version_no, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY version_no DESC) AS rn
  FROM ({CUSTOMER_HISTORY_SQL})
  WHERE valid_from <= DATE '2022-06-30' AND (valid_to IS NULL OR DATE '2022-06-30' <= valid_to)
) WHERE rn = 1
"""

