"""Merges the many small files that frequent loads leave, so that searches by either of two columns open few of them.

The rows are cut into slabs by the first column, and each slab into files by the second. With P files there are
about sqrt(P) slabs of sqrt(P) files: one value of the first column lies in the files of one slab, and one value of the
second in about one file of each slab. A reader skips the others by the value ranges that Parquet files carry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import model
from tierhouse.plans.silver import silver_table
from tierhouse.session import new_work_dir, resolve_as_of
from tierhouse.sources.store import LayerStore

SALES = (model.SILVER, "crm_sales_details")
SLAB, TIE = "__slab", "__tie"
#: Rows of a file; about 250 MB of order lines.
PART_ROWS = 10_000_000


def slab_of(column: Column, bounds: list, first: int = 1) -> Column:
    """The number of the slab a value falls in, by halving: each bound is the last value of its slab."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    below, above = slab_of(column, bounds[:middle], first), slab_of(column, bounds[middle + 1 :], first + middle + 1)
    return F.when(column <= F.lit(bounds[middle]), below).otherwise(above)


def write_clustered(rows: DataFrame, path: str, by: str, then_by: str, part_rows: int) -> None:
    """Writes stored ``rows`` to ``path`` in files of at most ``part_rows``, clustered by two columns.

    ``by`` is a number. N rows make at most ``2 * N / part_rows + 1`` files. A value that many rows share is spread over
    several tasks. Rows without a value of ``by`` have their own slab, as no search by it needs them.
    """
    full = rows.count() / part_rows
    slabs, tasks = max(1, math.isqrt(int(full))), max(1, int(full / 2))
    cuts = [number / slabs for number in range(1, slabs)]
    bounds = sorted(set(rows.agg(F.percentile_approx(by, cuts, max(10_000, 50 * slabs))).first()[0] or [])) if cuts else []
    slab = F.when(F.col(by).isNull(), 0).otherwise(slab_of(F.col(by), bounds)) if bounds else F.lit(0)
    # The place of a row in its file tells copies of a row apart, and is the same when a task runs again.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    spread = rows.withColumns({SLAB: slab, TIE: place}).repartitionByRange(tasks, SLAB, then_by, TIE)
    laid_out = spread.sortWithinPartitions(SLAB, then_by).drop(TIE)
    laid_out.write.option("maxRecordsPerFile", part_rows).partitionBy(SLAB).parquet(path)


def compact_table(store: LayerStore, layer: str, table: str, by: str, then_by: str, part_rows: int = PART_ROWS) -> None:
    """Rewrites a stored table in few files, clustered by two columns.

    Readers see the old files until the new ones are complete. Rows appended meanwhile stay as parts of their own. If the
    table was replaced meanwhile, or the run fails, the table stays as it is. Two writers must not commit at the same moment.
    The old files stay for readers that still use them. A table without rows stays as it is.
    """
    held = store.parts(layer, table)
    if not held:
        return
    path = store.new_folder(layer, table)
    write_clustered(store.read(layer, table), path, by, then_by, part_rows)
    now = store.parts(layer, table)
    if not set(held) <= set(now):
        raise RuntimeError(f"{layer}.{table} was replaced while it was compacted, and stays as it is")
    added = [part for part in now if part not in held]
    if written := store.subfolders(path):
        store.publish(layer, table, written + added)


def compact_sales_table_from(spark: SparkSession, root: str, as_of: str | None = None, part_rows: int = 10_000) -> DataFrame:
    """Stores the cleaned order lines of ``root`` as frequent small loads would, compacts them by customer and product,
    and returns them with ``part``, the file that holds each row."""
    store = LayerStore(spark, new_work_dir(spark, "compaction"), register=False)
    lines = silver_table(spark, root, SALES[1], resolve_as_of(spark, as_of))
    store.publish(*SALES, [store.write_version(lines, *SALES, file_rows=max(1, part_rows // 5))])
    compact_table(store, *SALES, "sls_cust_id", "sls_prd_key", part_rows)
    store.remove_replaced(*SALES)  # no one else reads this warehouse
    columns = [c for c in model.columns_of(model.SILVER_SCHEMAS[SALES[1]]) if c != model.LOAD_STAMP]
    return store.read(*SALES).select(*columns, F.col("_metadata.file_path").alias("part"))
