"""Distinct customers in any period, estimated from small stored summaries.

A distinct count cannot be added up over days, but sketches of the customer ids can be merged. One
sketch for each order day is stored; any run of days is then answered from these alone, and a new delivery
adds its own sketches without reading old lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse import model
from tierhouse.functions import dates
from tierhouse.plans.silver import silver_table
from tierhouse.session import new_work_dir, resolve_as_of
from tierhouse.sources.store import LayerStore

DAILY = (model.GOLD, "daily_customer_sketches")
DAILY_SCHEMA = "order_date DATE, customers BINARY"
#: A sketch has two to this power registers. With 14 its standard error is below 1%, and it has at most 16 KB.
REGISTERS = 14


def daily_sketches(sales: DataFrame) -> DataFrame:
    """One sketch of the buying customers for each order date."""
    bought = sales.where("sls_order_dt is not null and sls_cust_id is not null")
    sketch = F.hll_sketch_agg("sls_cust_id", F.lit(REGISTERS)).alias("customers")
    return bought.groupBy(F.col("sls_order_dt").alias("order_date")).agg(sketch)


def add_lines(store: LayerStore, sales: DataFrame) -> None:
    """Stores the sketches of more order lines. A day may have several; lines that come twice count once."""
    store.append_rows(daily_sketches(sales).coalesce(1), *DAILY)


def customers_between(store: LayerStore, first: str, last: str) -> float:
    """About how many customers ordered from day ``first`` to day ``last``."""
    days = store.read_table(*DAILY, DAILY_SCHEMA).where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return float(days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0))).first()[0])


def customers_by_period(daily: DataFrame) -> DataFrame:
    """The estimate for every run of calendar months from ``first_month`` to ``last_month`` that begins and ends with orders.

    Each month is merged once; a longer period adds one month to the one before it. The calendar bounds all tables here.
    """
    month = dates.month_start("order_date").alias("last_month")
    months = daily.groupBy(month).agg(F.hll_union_agg("customers").alias("customers"))
    firsts = months.select(F.col("last_month").alias("first_month"))
    runs = months.join(firsts, F.col("first_month") <= F.col("last_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = runs.withColumn("customers", F.hll_union_agg("customers").over(so_far))
    return merged.select("first_month", "last_month", F.hll_sketch_estimate("customers").cast("double").alias("customers"))


def approx_customers_by_period_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Stores the daily sketches of the cleaned order lines of ``root`` and answers every run of months from them."""
    store = LayerStore(spark, new_work_dir(spark, "periods"), register=False)
    add_lines(store, silver_table(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))
    return customers_by_period(store.read_table(*DAILY, DAILY_SCHEMA))
