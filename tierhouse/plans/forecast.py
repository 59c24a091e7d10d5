"""Revenue forecasts per product category, for planning stock and budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.plans.reports import category_month_revenue
from tierhouse.plans.silver import silver_table
from tierhouse.session import resolve_as_of

#: Months that are forecast, and how far back averages reach.
AHEAD = 12
MEMORY = 36


def _month_number(date: Column) -> Column:
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def _revenue(month: Column) -> Column:
    return F.coalesce(F.try_element_at("history", month), F.lit(0)).cast("double")


def _mean(months: Column) -> Column:
    return F.aggregate(months, F.lit(0.0), lambda total, m: total + _revenue(m)) / F.size(months)


def _methods(start: Column, month: Column) -> dict[str, Column]:
    """Forecasts of ``month`` from the revenue of the months before ``start``."""
    since = lambda months: F.sequence(F.greatest(F.col("first"), start - months), start - 1)
    same_month = F.transform(F.sequence(F.lit(1), F.lit(MEMORY // 12)), lambda years: month - 12 * years)
    same_month = F.filter(same_month, lambda m: m >= F.col("first"))
    return {
        "three years": _mean(since(MEMORY)),
        "one year": _mean(since(12)),
        "three months": _mean(since(3)),
        "same month": F.when(F.size(same_month) > 0, _mean(same_month)).otherwise(_mean(since(12))),
    }


def category_revenue_forecast(monthly: DataFrame, from_month: str) -> DataFrame:
    """Revenue of every category in each of the twelve months from ``from_month``.

    ``monthly`` holds ``cat``, ``order_month`` and ``revenue``; only months before ``from_month`` count.
    Four methods compete for each category: its average month of the last three years, of one
    year or of three months, and the average of the same calendar month. Each first forecasts the
    last known year from the time before it, and the one that comes closest is used. With less
    than two years of history it is the average month of the last year. A category's months
    are gathered in one row, which holds one number per calendar month.
    """
    start = _month_number(F.lit(from_month).cast("date"))
    known = monthly.where(F.col("order_month") < F.lit(from_month).cast("date")).withColumn("month", _month_number(F.col("order_month")))
    first = known.agg(F.min("month").alias("first"))  # a single row
    by_cat = known.groupBy("cat").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("history"))

    last_year = F.sequence(start - 12, start - 1)
    error = lambda name: F.aggregate(
        last_year, F.lit(0.0), lambda total, m: total + F.abs(_methods(start - 12, m)[name] - _revenue(m))
    )
    guesses = _methods(start, F.col("month"))
    ranked = F.array(*(F.named_struct(F.lit("error"), error(name), F.lit("name"), F.lit(name)) for name in guesses))
    method = F.when(F.col("first") <= start - 24, F.array_min(ranked)["name"]).otherwise("one year")
    forecast = F.coalesce(*(F.when(F.col("method") == name, guess) for name, guess in guesses.items()))
    return (
        by_cat.join(F.broadcast(first))
        .select("*", method.alias("method"), F.explode(F.sequence(start, start + AHEAD - 1)).alias("month"))
        .select(
            "cat",
            F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("order_month"),
            forecast.alias("forecast"),
        )
    )


def category_revenue_forecast_from(
    spark: SparkSession, root: str, from_month: str = "2024-01-01", as_of: str | None = None
) -> DataFrame:
    tables = ("crm_sales_details", "crm_prd_info", "erp_px_cat_g1v2")
    monthly = category_month_revenue(*(silver_table(spark, root, t, resolve_as_of(spark, as_of)) for t in tables))
    return category_revenue_forecast(monthly, from_month)
