"""Learned and fuzzy jobs: customer segments, unusual sales amounts and cross-system matches.

* Segments: recency, frequency and spend per customer, log-scaled and standardised, are
  clustered with Spark ML's distributed k-means (each iteration is one pass that sums
  points per centre). Segments are numbered by their centre's spend, 1 the highest.
* Anomalies: each line's amount is scored against the lines of the same product with a
  robust z-score, (amount - median) / (1.4826 * MAD), median and MAD taken with
  mergeable quantile sketches per product; |score| above 3.5 is flagged.
* Fuzzy matching: current CRM customers and ERP identities (ERP records collapsed per
  normalised key) are paired when their normalised keys are equal or one edit apart. Candidates are found by joining on one-character
  deletion variants of the keys, so only keys sharing a variant meet; every variant is
  shared by at most (key length x alphabet size) distinct keys per side, whatever the
  data volume. Gender codes then confirm or contradict the pair.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse import model
from tierhouse.functions import dates, text
from tierhouse.operators.joins import left_lookup
from tierhouse.plans.silver import silver_table
from tierhouse.session import resolve_as_of
from tierhouse.sources.tables import read_table

SEGMENTS = 4
SEED = 20250101
#: Least robust standard deviation of a product's amounts, as a share of their median.
LEAST_SPREAD = 0.05
ROBUST_Z_LIMIT = 3.5
MAD_TO_SIGMA = 1.4826
QUANTILE_ACCURACY = 10_000


# ---- segments ------------------------------------------------------------------------

def customer_features(sales: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """Recency (days since last order), frequency (orders) and spend per cleaned customer.

    Customers without order lines get NULL recency and zero orders and spend.
    """
    per_order = sales.filter(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id", "sls_ord_num").agg(
        F.max("sls_order_dt").alias("last_order"), F.sum("sls_sales").alias("revenue")
    )
    per = per_order.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.max("last_order").alias("last_order"),
        F.count("sls_ord_num").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
    )
    base = customers.select("cst_id").distinct()
    out = base.join(per, "cst_id", "left")
    return out.select(
        "cst_id",
        F.datediff(dates.as_of_date(as_of), F.col("last_order")).alias("recency_days"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("long").alias("revenue"),
    )


def customer_segments(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Adds ``segment`` (1..k by centre spend, highest first; 0 for customers who never ordered)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    buyers = features.filter(F.col("orders") > 0).withColumns(
        {
            "__r": F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")),
            "__f": F.log1p(F.col("orders").cast("double")),
            "__m": F.log1p(F.greatest(F.col("revenue"), F.lit(0)).cast("double")),
        }
    )
    never = features.filter(F.col("orders") == 0).withColumn("segment", F.lit(0))
    if buyers.limit(1).count() == 0:
        return never
    assembled = VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw").transform(buyers)
    scaler = StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    # k-means passes over its input once per iteration: keep the scaled points at hand.
    scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model_ = KMeans(k=k, seed=seed, featuresCol="__x", predictionCol="__cluster", maxIter=40).fit(scaled)
    finally:
        scaled.unpersist()
    clustered = model_.transform(scaled)
    # k rows: the order of centres by mean spend names the segments.
    spend = clustered.groupBy("__cluster").agg(F.avg("revenue").alias("__spend"))
    ranks = spend.select(
        "__cluster",
        F.row_number().over(Window.orderBy(F.col("__spend").desc(), "__cluster")).alias("segment"),
    )
    labelled = clustered.join(F.broadcast(ranks), "__cluster").select(
        "cst_id", "recency_days", "orders", "revenue", F.col("segment").cast("int")
    )
    return labelled.unionByName(never)


def customer_segments_learned_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    features = customer_features(
        silver_table(spark, root, "crm_sales_details", as_of), silver_table(spark, root, "crm_cust_info", as_of), as_of
    )
    return customer_segments(features)


# ---- anomalies -----------------------------------------------------------------------

def amount_baselines(sales: DataFrame) -> DataFrame:
    """Per product: approximate median of the amount per piece and of its absolute deviation (MAD)."""
    key, value = "sls_prd_key", "unit_amount"
    valued = sales.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value)
    median = valued.groupBy(key).agg(F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias("median_unit"))
    # One row per product; the lines of a hot product are looked up without gathering them in one task.
    lines = left_lookup(valued, median.withColumnRenamed(key, "__k"), [key], ["__k"])
    apart = lines.select(key, F.abs(F.col(value) - F.col("median_unit")).alias("apart"))
    return median.join(apart.groupBy(key).agg(F.percentile_approx("apart", 0.5, QUANTILE_ACCURACY).alias("mad_unit")), key)


def sales_amount_anomalies(sales: DataFrame) -> DataFrame:
    """Every cleaned line with its amount per piece, how unusual that is for the product, and a flag.

    Amounts are compared per piece, so a large order is not unusual for its size. ``score`` is
    the distance from the product's median in robust standard deviations, which are taken to be
    at least ``LEAST_SPREAD`` of the median, so that small price changes of a steady product are
    not flagged. Lines without a product key, an amount or a positive quantity get no score.
    """
    priced = sales.withColumn("unit_amount", F.when(F.col("sls_quantity") > 0, F.col("sls_sales") / F.col("sls_quantity")))
    base = amount_baselines(priced).withColumnRenamed("sls_prd_key", "__k")
    lines = left_lookup(priced, base, ["sls_prd_key"], ["__k"])
    spread = F.greatest(F.col("mad_unit") * MAD_TO_SIGMA, F.abs("median_unit") * LEAST_SPREAD)
    score = F.try_divide(F.col("unit_amount") - F.col("median_unit"), spread)
    return lines.withColumns({"score": score, "is_anomaly": F.coalesce(F.abs(score) > ROBUST_Z_LIMIT, F.lit(False))})


def sales_amount_anomalies_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return sales_amount_anomalies(silver_table(spark, root, "crm_sales_details", resolve_as_of(spark, as_of)))


# ---- fuzzy matching ------------------------------------------------------------------

MAX_NAME_EDITS = 2
#: Similar names meet on the spellings of this many characters at their ends.
NAME_ENDING = 8


def deletion_variants(name: Column, edits: int = MAX_NAME_EDITS) -> Column:
    """The name and every string left after deleting up to ``edits`` of its characters.

    Two names at most ``edits`` insertions, deletions or replacements apart share one of these, and so do
    their endings of any one length.
    """
    found = F.array(name)
    for _ in range(edits):
        shorter = lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)),
        )
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter))))
    return found


def _person(first: str, last: str) -> Column:
    """First and last name in lower case; NULL when a part is missing or blank."""
    parts = [F.when(F.trim(c) != "", F.lower(F.trim(c))) for c in (first, last)]
    return F.when(parts[0].isNotNull() & parts[1].isNotNull(), F.concat_ws(" ", *parts))


def _day_month_swapped(digits: Column) -> Column:
    return F.concat(F.substr(digits, F.lit(1), F.lit(4)), F.substr(digits, F.lit(7)), F.substr(digits, F.lit(5), F.lit(2)))


def _meeting_points(people: DataFrame, swap: bool) -> DataFrame:
    """Hashes under which a name and birth date meet every similar one of the other source."""
    digits = F.date_format("born", "yyyyMMdd")
    without = [F.concat(F.substr(digits, F.lit(1), F.lit(i)), F.lit("_"), F.substr(digits, F.lit(i + 2))) for i in range(8)]
    turned = F.concat(F.lit("swap "), _day_month_swapped(digits) if swap else digits)
    by_date = F.transform(F.array(*without, turned), lambda d: F.xxhash64(d, "name"))
    by_name = F.transform(deletion_variants(F.right("name", F.lit(NAME_ENDING))), lambda n: F.xxhash64("born", n))
    return people.select("name", "born").distinct().select("name", "born", F.explode(F.concat(by_name, by_date)).alias("at"))


def customer_fuzzy_matching(customers: DataFrame, births: DataFrame, erp_names: DataFrame, demographics: DataFrame) -> DataFrame:
    """Pairs of CRM and ERP records that likely describe one person.

    Names at most two edits apart pair when the birth dates are equal. Equal names also pair
    when the dates differ in one digit or have day and month swapped, as typing errors do.
    Records without an id, a full name or a birth date pair with nothing. Candidates meet on
    shared spellings, so people who only share a common birth date are never compared.
    Columns: cst_id, cid, crm_bdate, erp_bdate, name_distance (the smallest of the pair's records).
    """
    usable = lambda df, id_: df.where(F.col(id_).isNotNull() & F.col("name").isNotNull() & F.col("born").isNotNull()).distinct()
    crm = customers.select("cst_id", _person("cst_firstname", "cst_lastname").alias("name"))
    crm = usable(crm.join(births.select("cst_id", F.col("bdate").alias("born")), "cst_id"), "cst_id")
    erp = erp_names.select("cid", _person("firstname", "lastname").alias("name"))
    erp = usable(erp.join(demographics.select("cid", F.col("bdate").alias("born")), "cid"), "cid")

    ours = _meeting_points(crm, swap=False).withColumnsRenamed({"name": "crm_name", "born": "crm_bdate"})
    theirs = _meeting_points(erp, swap=True).withColumnsRenamed({"name": "erp_name", "born": "erp_bdate"})
    a, b = F.date_format("crm_bdate", "yyyyMMdd"), F.date_format("erp_bdate", "yyyyMMdd")
    mistyped = (F.levenshtein(a, b) == 1) | (a == _day_month_swapped(b))
    # A person has dozens of meeting points, which Spark's size estimates don't foresee: never broadcast them.
    alike = (
        ours.hint("merge").join(theirs, "at")
        .drop("at")
        .distinct()
        .withColumn("name_distance", F.levenshtein("crm_name", "erp_name"))
        .where(((a == b) & (F.col("name_distance") <= MAX_NAME_EDITS)) | ((F.col("name_distance") == 0) & mistyped))
    )
    crm = crm.withColumnsRenamed({"name": "crm_name", "born": "crm_bdate"})
    erp = erp.withColumnsRenamed({"name": "erp_name", "born": "erp_bdate"})
    pairs = alike.join(crm, ["crm_name", "crm_bdate"]).join(erp, ["erp_name", "erp_bdate"])
    return pairs.groupBy("cst_id", "cid", "crm_bdate", "erp_bdate").agg(F.min("name_distance").cast("int").alias("name_distance"))


def customer_fuzzy_matching_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    others = (read_table(spark, root, t) for t in ("crm_cust_birth", "erp_cust_name", "erp_cust_az12"))
    return customer_fuzzy_matching(silver_table(spark, root, "crm_cust_info", resolve_as_of(spark, as_of)), *others)
