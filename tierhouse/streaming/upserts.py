"""Streaming upserts into the cleaned customer and product tables.

Both work on the tables that the batch loads write. Arriving raw records are added to the
stored raw versions, and the cleaned rows of every customer or product they name are
rebuilt from all of these. Late and repeated records therefore change nothing they should
not, and a micro-batch that is applied again after a restart gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse import model
from tierhouse.plans import silver
from tierhouse.plans.merge import merge_customer_rows
from tierhouse.session import new_work_dir, resolve_as_of
from tierhouse.sources.store import LayerStore
from tierhouse.streaming.runner import append_once, file_stream, run_to_completion

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
CUSTOMER_COLUMNS = model.columns_of(model.BRONZE_SCHEMAS[CUSTOMERS])
PRODUCT_COLUMNS = [c for c in model.columns_of(model.SILVER_SCHEMAS[PRODUCTS]) if c != model.LOAD_STAMP]
# Hash buckets of the cleaned tables (None: the table's own, else the shuffle partitions);
# an upsert rewrites only the buckets it touches.
BUCKETS: int | None = None


def stream_customer_upserts(
    spark: SparkSession, folder: str, pattern: str, store: LayerStore, checkpoint: str, max_files: int | None = None,
    buckets: int | None = BUCKETS, as_of: str | None = None,
) -> None:
    """Keeps ``silver.crm_cust_info`` equal to the cleaned newest record of every customer."""
    as_of = resolve_as_of(spark, as_of)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        merge_customer_rows(store, batch, as_of, buckets)
        batch.unpersist()

    arriving = file_stream(spark, folder, pattern, model.BRONZE_SCHEMAS[CUSTOMERS], max_files)
    run_to_completion(arriving.writeStream.foreachBatch(upsert), checkpoint)


def stream_customer_upserts_from(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-customer-upserts")
    store = LayerStore(spark, work, register=False)
    stream_customer_upserts(spark, root, f"{CUSTOMERS}.parquet", store, f"{work}/_checkpoint")
    return store.read_table(model.SILVER, CUSTOMERS, model.silver_schema(CUSTOMERS)).select(*CUSTOMER_COLUMNS)


def stream_product_versions(
    spark: SparkSession, folder: str, pattern: str, store: LayerStore, checkpoint: str, max_files: int | None = None,
    buckets: int | None = BUCKETS, as_of: str | None = None,
) -> None:
    """Merges arriving product versions into ``silver.crm_prd_info``, reclosing intervals per product."""
    as_of = resolve_as_of(spark, as_of)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_once(store, batch, model.BRONZE, PRODUCTS, checkpoint, batch_id)
        touched = batch.select(silver.product_key("prd_key").alias("prd_key")).distinct()
        raw = store.read(model.BRONZE, PRODUCTS)
        affected = raw.join(touched, silver.product_key(raw["prd_key"]).eqNullSafe(touched["prd_key"]), "left_semi")
        rebuilt = silver.clean_products(affected, as_of).select(*PRODUCT_COLUMNS, model.LOAD_STAMP)
        store.upsert_bucketed(rebuilt, touched, model.SILVER, PRODUCTS, "prd_key", buckets)
        batch.unpersist()

    arriving = file_stream(spark, folder, pattern, model.BRONZE_SCHEMAS[PRODUCTS], max_files)
    run_to_completion(arriving.writeStream.foreachBatch(merge), checkpoint)


def stream_product_versions_from(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "stream-product-versions")
    store = LayerStore(spark, work, register=False)
    stream_product_versions(spark, root, f"{PRODUCTS}.parquet", store, f"{work}/_checkpoint")
    return store.read_table(model.SILVER, PRODUCTS, model.silver_schema(PRODUCTS)).select(*PRODUCT_COLUMNS)


# ---- Equivalent SQL (DuckDB): the final state once every row has arrived ---------------------

STREAM_CUSTOMER_UPSERTS_SQL = (
    "SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date "
    f"FROM ({silver.CLEAN_CUSTOMERS_SQL})"
)
