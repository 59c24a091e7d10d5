"""Market baskets: products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.sources.tables import read_table


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders of each and of both.

    ``lift`` is how much more often the two meet than if they were bought independently. Each
    product counts once per order; lines without an order number or product key are left out.
    Orders are joined with themselves on the order number, which spreads a hot product over
    all of its orders.
    """
    items = (
        sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product"))
        .where("order is not null and product is not null")
        .distinct()
    )
    pairs = (
        items.withColumnRenamed("product", "product_a")
        .join(items.withColumnRenamed("product", "product_b"), "order")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders"))
    )
    orders = items.groupBy("product").agg(F.count("*").alias("orders"))
    of = lambda side: orders.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    baskets = items.select(F.count_distinct("order")).scalar()
    lift = F.col("orders") * baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(of("a"), "product_a")
        .join(of("b"), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
    )


def products_bought_together_from(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(read_table(spark, root, "crm_sales_details"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (
  SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
n AS (SELECT p, count(*) AS orders FROM i GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders, any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM i)::DOUBLE / (any_value(na.orders) * any_value(nb.orders)) AS lift
FROM i a JOIN i b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY 1, 2
"""
