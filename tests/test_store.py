import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tierhouse.sources.store import LayerStore


def _store(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="store-"), register=False)


def test_replace_append_and_failed_write(spark):
    store = _store(spark)
    store.replace(spark.range(5).toDF("k"), "silver", "t")
    store.append_rows(spark.range(5, 8).toDF("k"), "silver", "t")
    assert sorted(r[0] for r in store.read("silver", "t").collect()) == list(range(8))
    before = store.current("silver", "t")
    failing = spark.range(3).toDF("k").withColumn("k", F.raise_error(F.lit("made-up failure")))
    with pytest.raises(Exception):
        store.replace(failing, "silver", "t")
    assert store.current("silver", "t") == before
    assert store.read("silver", "t").count() == 8


def test_upsert_rewrites_only_touched_buckets(spark):
    store = _store(spark)
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    store.replace_bucketed(rows, "silver", "t", "k", 16)
    first = store.commit_info("silver", "t")["buckets"]
    changed = spark.createDataFrame([(7, "new"), (5000, "new"), (None, "null key")], "k BIGINT, v STRING")
    store.upsert_bucketed(changed, changed.select("k"), "silver", "t", "k", 16)
    second = store.commit_info("silver", "t")["buckets"]
    touched = {r[0] for r in changed.select(LayerStore.bucket_of("k", 16)).collect()}
    for b, parts in first.items():
        if int(b) not in touched:
            assert second[b] == parts
        else:
            assert second[b] != parts
    got = {r["k"]: r["v"] for r in store.read("silver", "t").collect()}
    assert len(got) == 1002 and got[7] == "new" and got[5000] == "new" and got[None] == "null key" and got[8] == "old"
    store.upsert_bucketed(changed.limit(0), spark.createDataFrame([(None,)], "k BIGINT"), "silver", "t", "k", 16)
    assert None not in {r["k"] for r in store.read("silver", "t").collect()}


def test_catalog_follows_every_kind_of_load(spark):
    # Made-up rows. The catalog must show a table's current rows after each kind of write.
    layer = f"layer_{uuid.uuid4().hex[:8]}"
    store = LayerStore(spark, tempfile.mkdtemp(prefix="wh-"))
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id INT, v STRING")
    shown = lambda table: sorted(r.id for r in spark.table(f"{layer}.{table}").collect())
    store.create_empty(layer, "t", rows(1).schema)
    assert shown("t") == []
    store.replace(rows(1, 2), layer, "t")
    store.append_rows(rows(3), layer, "t")
    assert shown("t") == [1, 2, 3]
    store.replace_bucketed(rows(*range(20)), layer, "b", "id", 4)
    store.upsert_bucketed(rows(30), rows(3, 30).select("id"), layer, "b", "id")
    assert shown("b") == [*range(3), *range(4, 20), 30]
    other = LayerStore(spark, tempfile.mkdtemp(prefix="wh-"))
    assert other.create_empty(layer, "t", rows(1).schema) and shown("t") == [1, 2, 3]
    store.replace_bucketed(rows(1).limit(0), layer, "b", "id")
    assert shown("b") == []
