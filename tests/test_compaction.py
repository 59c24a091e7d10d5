"""Compaction of stored tables: rows stay, files are few, and searches by either column open few of them."""

import collections
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tierhouse.plans import compaction
from tierhouse.sources.store import LayerStore

AS_OF = "2025-01-01 00:00:00"
TABLE = ("silver", "t")


def assert_clustered(rows, part_rows, by, then_by):
    parts = collections.defaultdict(list)
    for row in rows:
        parts[row["part"]].append(row)
    assert max(map(len, parts.values())) <= part_rows
    assert len(parts) <= 2 * len(rows) / part_rows + 1
    for column in (by, then_by):
        values = {r[column] for r in rows} - {None}
        ranges = [(min(v), max(v)) for part in parts.values() if (v := [r[column] for r in part if r[column] is not None])]
        opened = sum(low <= value <= high for value in values for low, high in ranges) / len(values)
        assert opened <= 3 * math.sqrt(len(parts)), column


def test_hot_values_copies_and_nulls(spark):
    # A third of the rows share one customer and product and are equal; another share has no customer.
    store = LayerStore(spark, tempfile.mkdtemp(prefix="wh-"), register=False)
    number = F.xxhash64("id") % 500
    rows = spark.range(0, 30_000, 1, 6).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 11 != 0, F.abs(number)).alias("customer"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("p"), (F.col("id") * 7919 % 300).cast("string"))).alias("product"),
    )
    for part in rows.randomSplit([1.0] * 5, 1):
        store.append_rows(part, *TABLE)
    old = store.parts(*TABLE)
    reader = store.read(*TABLE)
    compaction.compact_table(store, *TABLE, "customer", "product", part_rows=1_000)
    found = store.read(*TABLE).withColumn("part", F.col("_metadata.file_path")).collect()
    plain = lambda rows: collections.Counter((r.customer, r["product"]) for r in rows)
    assert plain(found) == plain(rows.collect()) == plain(reader.collect())  # an open reader keeps the old files
    assert_clustered(found, 1_000, "customer", "product")
    store.append_rows(rows.limit(10), *TABLE)
    store.remove_replaced(*TABLE)
    assert store.read(*TABLE).count() == 30_010
    assert not set(old) & set(store.subfolders(store.table_dir(*TABLE)))


def test_rows_that_arrive_meanwhile_and_a_replaced_table(spark, monkeypatch):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="wh-"), register=False)
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "customer long, product string")
    write = compaction.write_clustered

    def meanwhile(change):
        def run(*args):
            write(*args)
            change()
        monkeypatch.setattr(compaction, "write_clustered", run)

    store.replace(rows(1, 2, 3), *TABLE)
    meanwhile(lambda: store.append_rows(rows(4), *TABLE))
    compaction.compact_table(store, *TABLE, "customer", "product", 2)
    assert sorted(r.customer for r in store.read(*TABLE).collect()) == [1, 2, 3, 4]
    meanwhile(lambda: store.replace(rows(9), *TABLE))
    with pytest.raises(RuntimeError, match="replaced"):
        compaction.compact_table(store, *TABLE, "customer", "product", 2)
    assert [r.customer for r in store.read(*TABLE).collect()] == [9]
