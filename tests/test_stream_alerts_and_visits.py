"""Overdue alerts and visits, streamed in pieces and in any order, against plain versions. Every row is made up for the test."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest

from tierhouse import model
from tierhouse.functions import dates
from tierhouse.sources.store import LayerStore
from tierhouse.streaming import visits

AS_OF = "2025-01-01 00:00:00"
EVENTS = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"


def land(spark, rows, schema, folder, name, pieces):
    """Writes rows as several files that arrive one after the other."""
    for i in range(pieces):
        spark.createDataFrame(rows[i::pieces], schema).coalesce(1).write.parquet(f"{folder}/{name}-{i}.parquet")


def new_store(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="wh-"), register=False)


def plain_visits(rows, gap):
    by_user, found = defaultdict(set), set()
    for event, ts, user, kind in rows:
        if event is not None and ts and user is not None:
            by_user[user].add((ts, event, kind == "purchase"))
    for user, own in by_user.items():
        own, start = sorted(own), 0
        for i in range(1, len(own) + 1):
            if i == len(own) or own[i][0] - own[i - 1][0] > gap:
                run = own[start:i]
                found.add((user, run[0][0], run[-1][0], len({e for _, e, _ in run}), any(p for *_, p in run)))
                start = i
    return found


@pytest.mark.parametrize("pieces", [1, 5])
def test_late_events_correct_stored_visits(spark, tmp_path, pieces):
    draw = random.Random(pieces)
    base = dt.datetime(2024, 3, 30, 22)
    times = [base + dt.timedelta(minutes=40 * draw.randrange(200)) for _ in range(250)] + [None]
    rows = [(draw.randrange(200), draw.choice(times), draw.choice([1, 1, 2, 3]), draw.choice(["view", "purchase", None, "view", "view"])) for _ in range(260)]
    rows += rows[:30] + [(None, base, 1, "view"), (1, base, None, "view")]
    rows += [(900, base + dt.timedelta(days=20), 9, "view"), (901, base + dt.timedelta(days=20, hours=2), 9, "view"),
             (902, base + dt.timedelta(days=20, hours=4, microseconds=1), 9, "view")]
    land(spark, rows, EVENTS, f"{tmp_path}/in", "events", pieces)
    store = new_store(spark)
    for _ in range(2):
        query = visits.stream_customer_visits(spark, f"{tmp_path}/in/*", "*.parquet", EVENTS, store, f"{tmp_path}/c", max_files=1)
        query.awaitTermination()
    got = [tuple(r) for r in store.read_table(*visits.VISITS, visits.VISIT_SCHEMA).select(*visits.VISIT_SCHEMA.replace(",", "").split()[::2]).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_visits(rows, dt.timedelta(hours=2))


def test_a_repeated_batch_changes_no_visit(spark):
    store, ts = new_store(spark), dt.datetime(2024, 1, 1, 12)
    first = spark.createDataFrame([(1, ts, 1, "view"), (2, ts + dt.timedelta(hours=3), 1, "view")], EVENTS)
    between = spark.createDataFrame([(3, ts + dt.timedelta(hours=2), 1, "purchase")], EVENTS)
    for batch_id, batch in [(0, first), (0, first), (1, between), (1, between)]:
        visits.add_events(store, batch, "c", batch_id)
    row = store.read(*visits.VISITS).collect()
    assert [(r.visit_start, r.visit_end, r.events, r.purchased) for r in row] == [(ts, ts + dt.timedelta(hours=3), 3, True)]
    assert store.read(*visits.EVENTS).count() == 3


def test_slices_with_many_parts_are_merged(spark):
    store, day = new_store(spark), dates.month_index("d")
    for i in range(5):
        rows = spark.createDataFrame([(i, dt.date(2024, 1, 1)), (i, dt.date(2024, 2 + i, 1))], "k int, d date")
        store.append_slices(rows, "gold", "t", day, most=3)
    parts = store.commit_info("gold", "t")["buckets"]
    assert len(parts[str(2024 * 12 + 1)]) <= 3 and len(parts) == 6
    assert sorted(r.k for r in store.read("gold", "t").where("d = '2024-01-01'").collect()) == list(range(5))
