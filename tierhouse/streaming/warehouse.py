"""A warehouse kept current from a stream of feed lines.

Each micro-batch adds its well-formed lines to the bronze tables and its refused lines to the
quarantine, appends the cleaned order lines, cleans those other tables that received lines
again, and then refreshes the gold layer, since a late product version or customer changes
order lines stored long ago. The trigger interval says how often that is worth its cost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse import model
from tierhouse.plans import gold, silver, warehouse
from tierhouse.session import new_work_dir, resolve_as_of
from tierhouse.sources import delimited
from tierhouse.sources.store import LayerStore
from tierhouse.streaming.runner import append_once, file_stream, start_stream

LINE_SCHEMA = "line_id BIGINT, file_path STRING, line STRING"
SALES = "crm_sales_details"
#: The line of each file that may be its header: the one with the smallest id so far.
FIRST_LINES = ("stream", "first_lines")


def _add_lines(store: LayerStore, batch: DataFrame, files: set[str], checkpoint: str, batch_id: int, as_of: str) -> None:
    """Adds a batch of lines to the bronze tables, the quarantine and the cleaned order lines.

    A file's first line is held back until a smaller one arrives, so the header is never loaded,
    in whatever order lines come. The held lines are replaced last: if the run stops before, the
    repeated batch starts from the same ones, and tables that have the batch already skip it.
    """
    streams = store.commit_info(*FIRST_LINES).get("streams", {})
    if streams.get(checkpoint, -1) >= batch_id:
        return
    lines = store.read_table(*FIRST_LINES, LINE_SCHEMA).unionByName(batch).persist()
    firsts = delimited.header_ids(lines)
    for feed in (f for f in model.FEEDS if f.file_path in files):
        schema = model.bronze_schema(feed.table)
        long = F.when(delimited.oversized_fields(schema), f"a value is longer than {model.MAX_TEXT_LENGTH} characters")
        parsed = delimited.parse_feed(lines, feed.table, firsts)
        parsed = parsed.withColumn(delimited.REASON, F.coalesce(delimited.REASON, long))
        good = delimited.good_rows(parsed, feed.table)
        append_once(store, delimited.rejected_rows(parsed), warehouse.QUARANTINE, feed.table, checkpoint, batch_id)
        append_once(store, good, model.BRONZE, feed.table, checkpoint, batch_id)
        if feed.table == SALES:
            append_once(store, silver.clean_sales(good, as_of), model.SILVER, SALES, checkpoint, batch_id)
    is_first = reduce(lambda a, b: a | b, ((F.col("file_path") == f) & (F.col("line_id") == i) for f, i in firsts.items()))
    store.replace(lines.where(is_first).coalesce(1), *FIRST_LINES, {"streams": {**streams, checkpoint: batch_id}})
    lines.unpersist()


def stream_refresh_warehouse(
    spark: SparkSession, folder: str, pattern: str, store: LayerStore, checkpoint: str, as_of: str,
    interval: str | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Starts keeping all layers current from the feed lines that land in ``folder``.

    With an ``interval``, such as ``10 minutes``, the stream runs until it is stopped; without one it
    ends after the lines that are there now. No number of refused lines stops it. Started
    again with the same ``checkpoint`` it goes on where it stopped, and no row is lost or repeated.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        files = set(delimited.header_ids(batch))
        if files:
            _add_lines(store, batch, files, checkpoint, batch_id, as_of)
            tables = [f.table for f in model.FEEDS if f.file_path in files and f.table != SALES]
            if tables:
                bronze = {t: store.read_table(model.BRONZE, t, model.bronze_schema(t)) for t in tables}
                warehouse.load_silver(store, bronze, as_of)
            warehouse.load_gold(store, as_of)
        batch.unpersist()

    lines = file_stream(spark, folder, pattern, LINE_SCHEMA, max_files)
    return start_stream(lines.writeStream.foreachBatch(refresh), checkpoint, interval)


def stream_refresh_warehouse_from(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The sales fact after the feed lines of ``root`` have streamed into an empty warehouse."""
    work = new_work_dir(spark, "stream-warehouse")
    store = LayerStore(spark, work, register=False)
    query = stream_refresh_warehouse(
        spark, root, "extract_lines.parquet", store, f"{work}/_checkpoint", resolve_as_of(spark, as_of)
    )
    query.awaitTermination()
    return store.read_table(model.GOLD, "fact_sales", gold.FACT_SCHEMA)
