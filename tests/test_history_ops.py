import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tierhouse.operators import history
from tierhouse.operators.history import asc, desc
from tierhouse.plans import versions


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot key holding a third of the rows, a large NULL-key group, and a long tail.
    for i in range(900):
        rows.append(("hot", rnd.randint(0, 40), rnd.choice([None, "a", "b"]), i))
    for i in range(400):
        rows.append((None, rnd.choice([None, 1, 2, 3]), "n", 10_000 + i))
    for i in range(1400):
        rows.append((f"k{rnd.randint(0, 300)}", rnd.choice([None, rnd.randint(0, 9)]), rnd.choice(["x", "y"]), 20_000 + i))
    rows += rows[:50]  # exact repeats
    return rows


def test_sequence_matches_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, d int, t string, v int")
    order = [asc("d"), desc("t", nulls_first=False), asc("v")]
    got = history.sequence_within_key(df, ["k"], order, next_values={"nxt": "v"}, position="pos", is_last="last")
    w = Window.partitionBy("k").orderBy(*[s.expr() for s in order])
    want = df.select(
        "*",
        F.lead("v").over(w).alias("nxt"),
        F.row_number().over(w).alias("pos"),
        F.lead(F.lit(1)).over(w).isNull().alias("last"),
    )
    cols = ["k", "d", "t", "v", "nxt", "pos", "last"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_previous_matches_lag(spark):
    df = spark.createDataFrame(_rows(), "k string, d int, t string, v int")
    order = [asc("d"), asc("t"), asc("v")]
    got = history.previous_in_order(df, ["k"], order, {"prev": "v"})
    w = Window.partitionBy("k").orderBy(*[s.expr() for s in order])
    want = df.withColumn("prev", F.lag("v").over(w))
    cols = ["k", "d", "t", "v", "prev"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_sequence_on_sampled_ranges(spark):
    # Enough rows that range bounds come from a sample, with a third of them on one key.
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k"),
        ((F.col("id") * 7919) % 5003).cast("int").alias("d"),
        F.col("id").alias("v"),
    )
    order = [asc("d"), asc("v")]
    got = history.sequence_within_key(df, ["k"], order, next_values={"nxt": "v"}, position="pos", is_last="last")
    w = Window.partitionBy("k").orderBy(*[s.expr() for s in order])
    want = df.select(
        "*",
        F.lead("v").over(w).alias("nxt"),
        F.row_number().over(w).alias("pos"),
        F.lead(F.lit(1)).over(w).isNull().alias("last"),
    )
    cols = ["k", "d", "v", "nxt", "pos", "last"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == want.count()


def test_sequence_over_slices_of_dates(spark):
    # Keys that skip years, a hot key, a large NULL key, NULL dates and ties on the date.
    days = F.when(F.col("id") % 11 > 0, F.date_add(F.lit("2015-01-01").cast("date"), ((F.col("id") * 7919) % 4000).cast("int")))
    df = spark.range(6_000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, (F.col("id") % 997).cast("string")).alias("k"),
        days.alias("d"),
        F.col("id").alias("v"),
    )
    for first in (asc("d"), desc("d"), desc("d", nulls_first=True)):
        order = [first, asc("v")]
        got = history.sequence_within_key(df, ["k"], order, next_values={"nxt": "v"}, position="pos", is_last="last")
        w = Window.partitionBy("k").orderBy(*[s.expr() for s in order])
        want = df.select(
            "*", F.lead("v").over(w).alias("nxt"), F.row_number().over(w).alias("pos"), F.lead(F.lit(1)).over(w).isNull().alias("last")
        )
        assert got.exceptAll(want).isEmpty() and got.count() == want.count()
