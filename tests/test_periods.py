"""Distinct customers of any period, estimated from stored sketches, against plain counts."""

import datetime as dt
import random
import tempfile

import pytest

from tierhouse.plans import periods
from tierhouse.sources.store import LayerStore

AS_OF = "2025-01-01 00:00:00"


def test_any_period_is_answered_from_stored_sketches(spark):
    draw, start = random.Random(1), dt.date(2023, 11, 20)
    rows = [(draw.randrange(9000), start + dt.timedelta(days=draw.randrange(130))) for _ in range(40_000)]
    rows = [r for r in rows if r[1].month != 1] + [(None, start), (1, None)]
    store = LayerStore(spark, tempfile.mkdtemp(prefix="wh-"), register=False)
    for part in (rows[::2], rows[1::2], rows[:5000]):  # the last lines come twice
        periods.add_lines(store, spark.createDataFrame(part, "sls_cust_id long, sls_order_dt date"))
    known = [r for r in rows if None not in r]
    months = sorted({d.replace(day=1) for _, d in known})
    found = {(r.first_month, r.last_month): r.customers for r in periods.customers_by_period(store.read(*periods.DAILY)).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in found.items():
        assert estimate == pytest.approx(len({c for c, d in known if a <= d.replace(day=1) <= b}), rel=0.05)
    week = len({c for c, d in known if dt.date(2023, 12, 1) <= d <= dt.date(2023, 12, 7)})
    assert periods.customers_between(store, "2023-12-01", "2023-12-07") == pytest.approx(week, rel=0.05)
    assert periods.customers_between(store, "2020-01-01", "2020-12-31") == 0
