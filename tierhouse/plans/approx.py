"""Approximate aggregates for dashboards and profiling over the largest tables.

All of them are single-pass, mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), so each task folds its rows into a sketch
of bounded size and only sketches cross the shuffle, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import model
from tierhouse.functions import dates
from tierhouse.plans.silver import silver_table
from tierhouse.session import resolve_as_of
from tierhouse.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketches. 0.015 gives 2^13
# registers (1.15% standard error), so a 5% error band is more than four deviations wide.
DISTINCT_RSD = 0.015
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return (
        sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
        .groupBy(dates.month_start("sls_order_dt").alias("order_month"))
        .agg(F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).cast("double").alias("customers"))
    )


def approx_line_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned line amounts per order year."""
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("order_year"))
        .agg(q.alias("q"))
        .select("order_year", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def frequent_values(df: DataFrame, column: str, support: float, out: str = "lines") -> DataFrame:
    """Values of ``column`` carrying at least ``support`` of all rows, with their row counts.

    Counting per value is a partial aggregate (one row per value and task crosses the
    shuffle), and the total is a scalar subquery over the same scan, so the counts are
    exact; that satisfies any error bound an approximate heavy-hitter sketch would give.
    NULL values are not reported but count toward the total.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out))
    return counts.filter(F.col(out) >= total * F.lit(support)).select(column, F.col(out).cast("double"))


def approx_frequent_products(raw_sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Product keys on at least ``support`` of all order lines, with their line counts."""
    return frequent_values(raw_sales.select("sls_prd_key"), "sls_prd_key", support)


def approx_column_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct non-NULL values of every column, one scan per table.

    Each row is unpivoted into (column, 64-bit hash of the value) pairs and one sketch is
    kept per column, so a wide table costs one small sketch per column rather than one
    very wide aggregate buffer, and every column type feeds the sketch the same way.
    NULLs stay NULL and are not counted. Columns of an empty table get 0.
    """
    spark = next(iter(tables.values())).sparkSession
    out = None
    for table, df in tables.items():
        hashed = [
            F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("v"))
            for c in df.columns
        ]
        pairs = df.select(F.explode(F.array(*hashed)).alias("p"))
        part = (
            pairs.groupBy(F.col("p.column_name").alias("column_name"))
            .agg(F.approx_count_distinct("p.v", DISTINCT_RSD).alias("distinct_values"))
            .withColumn("table_name", F.lit(table))
        )
        out = part if out is None else out.unionByName(part)
    names = spark.createDataFrame(
        [(t, c) for t, df in tables.items() for c in df.columns], "table_name STRING, column_name STRING"
    )
    joined = names.join(out, ["table_name", "column_name"], "left")
    return joined.select(
        "table_name", "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("double").alias("distinct_values")
    )


def approx_monthly_customers_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return approx_monthly_customers(silver_table(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


def approx_line_amount_quantiles_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return approx_line_amount_quantiles(silver_table(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


def approx_frequent_products_from(spark: SparkSession, root: str) -> DataFrame:
    return approx_frequent_products(read_table(spark, root, "crm_sales_details"))


def approx_column_cardinality_from(spark: SparkSession, root: str) -> DataFrame:
    return approx_column_cardinality({t: read_table(spark, root, t) for t in model.RAW_TABLES})
