"""Visits of users, kept current from a stream of events that may arrive late.

A visit is a run of one user's events without a pause longer than the gap. A watermark would drop
events that come after their visit was closed. Here they correct it instead: a micro-batch
reads the stored visits that its events may touch, and the events of these visits only,
finds the visits anew and replaces them. Nothing is kept in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.session import new_work_dir
from tierhouse.sources.store import LayerStore
from tierhouse.sources.tables import read_table
from tierhouse.streaming.runner import file_stream, start_stream

GAP_SECONDS = 2 * 3600
#: Events of stored visits, in slices by day, and the visits, in slices by the day they start.
EVENTS = ("stream", "visit_events")
VISITS = ("gold", "user_visits")
EVENT_SCHEMA = "event_id BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ, purchase BOOLEAN"
VISIT_SCHEMA = "user_id BIGINT, visit_start TIMESTAMP_NTZ, visit_end TIMESTAMP_NTZ, events BIGINT, purchased BOOLEAN"


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 by the clock that ``ts`` shows; no time zone applies."""
    hours = F.unix_date(ts.cast("date")) * F.lit(24).cast("long") + F.hour(ts)
    return (hours * 60 + F.minute(ts)) * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def _cell(ts: Column, gap_seconds: int) -> Column:
    """Start of the gap-long stretch of time that holds ``ts``."""
    return _micros(ts) - F.pmod(_micros(ts), F.lit(gap_seconds * 1_000_000))


def _day(ts: str) -> Column:
    return F.unix_date(F.col(ts).cast("date"))


def visit_events(events: DataFrame) -> DataFrame:
    """The rows of ``events`` that count: those with an id, a time and a user, each once."""
    known = events.where("event_id is not null and ts is not null and user_id is not null")
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return known.select("event_id", "user_id", "ts", bought.alias("purchase")).distinct()


def find_visits(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The visits among ``events`` (event_id, user_id, ts, purchase).

    Events less than a gap apart belong together anyway, so they are first summed up in cells of that length.
    What has to be read in order is then bounded by the calendar, however many events a user has.
    """
    celled = events.withColumn("cell", _cell(F.col("ts"), gap_seconds))
    cells = celled.groupBy("user_id", "cell").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    w = Window.partitionBy("user_id").orderBy("cell")
    pause = _micros(F.col("first")) - _micros(F.lag("last").over(w))
    starts = cells.withColumn("start", F.when(F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)), F.col("first")))
    starts = starts.select("user_id", "cell", F.last("start", ignorenulls=True).over(w).alias("visit_start"))
    return celled.join(starts, ["user_id", "cell"]).groupBy("user_id", "visit_start").agg(
        F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events"), F.bool_or("purchase").alias("purchased")
    )


def _touched_visits(store: LayerStore, events: DataFrame, gap_seconds: int) -> DataFrame:
    """Stored visits that an event of the batch lies in, or no further than a gap away from."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    cells = events.groupBy("user_id", _cell(F.col("ts"), gap_seconds).alias("cell"))
    cells = cells.agg((F.min("ts") - gap).alias("from"), (F.max("ts") + gap).alias("to")).drop("cell")
    earliest, latest = cells.agg(F.min("from"), F.max("to")).first()
    held = store.read_table(*VISITS, VISIT_SCHEMA)
    if earliest is not None:  # files without such visits are skipped
        held = held.where((F.col("visit_end") >= F.lit(earliest).cast("timestamp_ntz")) & (F.col("visit_start") <= F.lit(latest).cast("timestamp_ntz")))
    near = (held["user_id"] == cells["user_id"]) & (held["visit_end"] >= cells["from"]) & (held["visit_start"] <= cells["to"])
    return held.join(cells, near, "left_semi")


def add_events(store: LayerStore, batch: DataFrame, checkpoint: str, batch_id: int, gap_seconds: int = GAP_SECONDS) -> None:
    """Takes a batch of events into the stored visits; a batch that they hold already changes nothing."""
    held = {t: store.commit_info(*t).get("streams", {}) for t in (EVENTS, VISITS)}
    new = visit_events(batch).persist()
    if held[VISITS].get(checkpoint, -1) < batch_id and not new.isEmpty():
        touched = _touched_visits(store, new, gap_seconds).persist()
        first, last = touched.agg(F.min(_day("visit_start")), F.max(_day("visit_end"))).first()
        days = range(first, last + 1) if first is not None else ()
        again = store.read_slices(*EVENTS, days, EVENT_SCHEMA)
        inside = (again["user_id"] == touched["user_id"]) & again["ts"].between(touched["visit_start"], touched["visit_end"])
        visits = find_visits(again.join(touched, inside, "left_semi").unionByName(new), gap_seconds).persist()
        changed = touched.select("visit_start").union(visits.select("visit_start")).select(_day("visit_start")).distinct()
        slices = [r[0] for r in changed.collect()]  # bounded by the calendar
        kept = store.read_slices(*VISITS, slices, VISIT_SCHEMA).join(touched, ["user_id", "visit_start"], "left_anti")
        info = {"streams": {**held[VISITS], checkpoint: batch_id}}
        store.replace_slices(kept.unionByName(visits), *VISITS, _day("visit_start"), slices, info)
        touched.unpersist()
        visits.unpersist()
    if held[EVENTS].get(checkpoint, -1) < batch_id:
        store.append_slices(new, *EVENTS, _day("ts"), {"streams": {**held[EVENTS], checkpoint: batch_id}})
    new.unpersist()


def stream_customer_visits(
    spark: SparkSession, folder: str, pattern: str, schema, store: LayerStore, checkpoint: str,
    gap_seconds: int = GAP_SECONDS, interval: str | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Starts keeping the stored visits current from events that land in ``folder``, until stopped if there is an ``interval``."""
    events = file_stream(spark, folder, pattern, schema, max_files)
    add = lambda batch, batch_id: add_events(store, batch, checkpoint, batch_id, gap_seconds)
    return start_stream(events.writeStream.foreachBatch(add), checkpoint, interval)


def stream_customer_visits_from(spark: SparkSession, root: str) -> DataFrame:
    """The visits after all events of ``root`` have streamed in."""
    work = new_work_dir(spark, "stream-visits")
    store = LayerStore(spark, work, register=False)
    schema = read_table(spark, root, "events").schema
    stream_customer_visits(spark, root, "events.parquet", schema, store, f"{work}/_checkpoint").awaitTermination()
    return store.read_table(*VISITS, VISIT_SCHEMA)
