"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm.running_totals import running_totals
from tierhouse.llm.tables import broadcast_if_small, read_table, stored

#: Weight of a source at the start and at the end of training, changing evenly in between.
#: Sources take these in turn, in the order of their names. On average they weigh 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: The most often that the mix repeats a source.
MAX_REPEATS = 3


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, schedules: tuple[tuple[float, float], ...], max_repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with ``early``, ``late`` and ``target``, the words the mix takes of each.

    Targets share the size of the whole corpus by weight. None exceeds ``max_repeats`` times
    its source's size; what is cut off there goes to the other sources by weight.
    """
    ordered = running_totals(
        sources.select("*", F.col("source").isNull().alias("unnamed"), F.lit(1).cast("long").alias("one")),
        ["unnamed", "source"],
        "one",
    ).drop("unnamed", "one")
    turn = (F.col("position") % len(schedules) + 1).cast("int")
    early, late = (F.element_at(F.array(*(F.lit(float(s[i])) for s in schedules)), turn) for i in (0, 1))
    weighed = ordered.withColumns({"early": early, "late": late}).drop("position", "preceding")
    weight, most = (F.col("early") + F.col("late")) / 2, F.col("source_size") * float(max_repeats)
    words_per_weight, last = 0.0, None
    while words_per_weight != last:  # grows until no further source reaches its limit
        last = words_per_weight
        full = most < weight * last
        total, taken, open_weight = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, weight))
        ).first()
        if not total or not open_weight:
            break
        words_per_weight = max(last, (total - (taken or 0.0)) / open_weight)
    return weighed.withColumn("target", F.least(most, weight * words_per_weight))


def _moment(share: Column, early: Column, late: Column) -> Column:
    """When in training (0 to 1) a source with these weights has delivered ``share`` of its words.

    The delivered share at time t is the weight's integral up to t over its integral up to 1.
    """
    slope = (late - early) / (early + late)
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share)
    return 2 * share / ((1 - slope) + root)


def _total_demand(targets: DataFrame) -> tuple[float, float]:
    """Words that all sources together deliver up to time t, as the factors of t and of t squared."""
    per_weight = F.try_divide("target", (F.col("early") + F.col("late")) / 2)
    sums = targets.agg(F.sum(per_weight * F.col("early")), F.sum(per_weight * (F.col("late") - F.col("early")) / 2)).first()
    return sums[0] or 0.0, sums[1] or 0.0


def _words_by(moment: Column, steady: float, growing: float) -> Column:
    return steady * moment + growing * moment * moment


def plan_mixture(
    docs: DataFrame,
    order: list[str],
    schedules: tuple[tuple[float, float], ...] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """``docs`` (source, size and more) with the mix's decisions for every row.

    Added are ``source_size``, ``target``, ``taken`` (words the mix takes of the row, repeats
    counted) and ``positions``, one training position for each time the row is used, in words
    of all sources from the start. A source's rows are drawn in an order fixed by ``order``, which should tell
    rows apart: the whole source as often as the target allows, then rows up to the rest.
    A NULL source is a source of its own, named last. Rows of size 0 take no words; they are
    used as often as their place in the draw says.
    """
    drawn = docs.withColumns({"unnamed": F.col("source").isNull(), "draw": F.xxhash64(*order)})
    placed = running_totals(drawn, ["unnamed", "source", "draw", *order], "size").drop("position", "unnamed", "draw")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("preceding").alias("start"))
    targets = source_targets(stored(sizes, "sources"), schedules, max_repeats)
    targets = broadcast_if_small(stored(targets, "targets").withColumnRenamed("source", "named"), 100_000)
    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("named")))

    size, whole, target = F.col("size"), F.col("source_size"), F.col("target")
    offset = F.col("preceding") - F.col("start")
    rounds = F.coalesce(F.floor(F.try_divide(target, whole)), F.lit(0)).cast("int")
    uses = rounds + (offset + size / 2 <= target - rounds * whole).cast("int")
    uses = F.when(whole > 0, F.least(uses, F.lit(max_repeats))).otherwise(1)
    steady, growing = _total_demand(targets)
    rows = rows.withColumns({"uses": uses, "offset": offset})
    share = lambda i: F.least(F.coalesce(F.try_divide(F.col("offset") + i * whole, target), F.lit(0.0)), F.lit(1.0))
    position = lambda i: _words_by(_moment(share(i), F.col("early"), F.col("late")), steady, growing)
    positions = F.when(F.col("uses") > 0, F.transform(F.sequence(F.lit(0), F.col("uses") - 1), position))
    return rows.withColumns(
        {"taken": F.col("uses") * size, "positions": F.coalesce(positions, F.array().cast("array<double>"))}
    ).drop("preceding", "start", "offset", "uses", "early", "late", "named")


def _measured(docs: DataFrame, *columns: Column) -> DataFrame:
    """What the mix decides by, for every row of ``docs``, and ``columns``."""
    return docs.select(
        *columns, "source", count_words(F.col("text")).alias("size"), "doc_id", F.xxhash64("text").alias("text_hash")
    )


def mix(docs: DataFrame, order: tuple[str, ...] = ("doc_id", "text_hash")) -> DataFrame:
    """The training corpus: ``docs`` repeated or left out as the mix says, sorted by training position."""
    rows = _measured(docs, F.struct(*docs.columns).alias("row"))
    uses = plan_mixture(rows, list(order)).select("row", F.explode("positions").alias("position"))
    return uses.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def mixture_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its words, its source's words and target, and how many words the mix takes of it.

    The documents are mixed and stored as a training corpus, and their uses are counted there.
    """
    docs, order = read_table(spark, sf_dir, "documents"), ("doc_id", "size")
    corpus = stored(mix(docs.select("doc_id", "source", "text"), order), "mixture", "zstd")
    used = corpus.groupBy(F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("used")).agg(F.count("*").alias("uses"))
    # Copies of a row share its uses; those planned to be used most come first.
    copies = Window.partitionBy("doc_id", "source", "text_hash")
    plan = plan_mixture(stored(_measured(docs), "sizes"), list(order)).drop("taken").withColumns(
        {"copies": F.count("*").over(copies), "copy": F.row_number().over(copies.orderBy(F.size("positions").desc()))}
    )
    rows = plan.join(used, F.struct("doc_id", "source", "text_hash") == F.col("used"), "left")
    uses = F.coalesce(F.floor((F.col("uses") + F.col("copies") - F.col("copy")) / F.col("copies")), F.lit(0))
    return rows.select(
        "doc_id", "size", "source_size", "target", (uses * F.col("size")).alias("taken"),
        F.get("positions", F.lit(0)).alias("first_position"),
    )
