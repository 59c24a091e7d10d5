"""Finding benchmark passages in a corpus through a positional inverted index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.tables import lower_ascii, read_table, row_key, stored

#: Consecutive words of a benchmark item that count as a leak.
WINDOW = 10
#: Share of a window's words that must stand close together for a proximity match.
NEAR = 0.8
#: Benchmark windows, or their words, that are sent to every executor at once.
BLOCK = 500_000
#: Consecutive words by which proximity matches are looked up. Single words are too frequent for that.
RUN = 3

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Runs of letters and digits in lower case; every character outside ASCII counts as a letter."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows (item_id, phrase) of ``items`` (item_id, text); a shorter item is one window."""
    words = items.select("item_id", split_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("phrase"))
    return phrases.distinct()


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``n_words``, and which of its words and which items leaked.

    ``passages`` holds the (start, length) of every occurrence of a window, ``items`` the ids of the
    items they come from, and ``near_items`` those of items of which a window does not match word for word,
    but most of its words stand together. A window is never missed for replaced words as long as
    the share ``NEAR`` of its distinct words is left, whichever were replaced.

    Each window is looked up by its rarest word in the corpus, and for proximity also by runs of
    words, one more than words may be replaced, so that one run is always whole. The postings of these,
    shifted by their place in the window, say where the window would have to begin;
    the rest of the phrase is compared there. Documents without words match nothing. A benchmark of
    more than ``BLOCK`` windows is looked up in several passes. ``docs`` should be read from
    files, so that each pass numbers its rows alike.
    """
    phrases = stored(benchmark_windows(items, window), "windows")
    terms = phrases.select(F.explode("phrase").alias("word")).distinct()
    corpus_words = docs.select(F.explode(split_words(F.col("text"))).alias("word"))
    if terms.count() <= BLOCK:
        counts = corpus_words.join(F.broadcast(terms), "word").groupBy("word").count()
    else:  # counted before the join, so that frequent words are not shuffled one by one
        counts = corpus_words.groupBy("word").count().join(terms, "word")
    frequency = stored(counts, "term-counts")
    places = phrases.select("item_id", "phrase", F.posexplode("phrase").alias("place", "word"))
    distinct = F.size(F.array_distinct("phrase"))
    needed = F.ceil(distinct * NEAR).cast("int")
    pieces = distinct - needed + 1
    runs = F.floor(F.size("phrase") / pieces) >= RUN
    held = (
        places.join(frequency, "word")  # a word that no document has cannot match
        .groupBy("item_id", "phrase")
        .agg(F.array_sort(F.collect_list(F.struct("count", "word", "place"))).alias("rarest"))
        .where(F.size(F.array_distinct(F.transform("rarest", lambda r: r["word"]))) >= needed)
    )
    # Windows too short for runs are looked up by as many of their rarest words instead.
    by_word = F.transform(
        F.slice("rarest", 1, F.when(runs, 1).otherwise(pieces)),
        lambda r: F.struct(F.xxhash64(r["word"]).alias("key"), r["place"].alias("place")),
    )
    starts = F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.floor(i * F.size("phrase") / pieces).cast("int"))
    by_run = F.transform(
        starts,
        lambda at: F.struct(F.xxhash64(*(F.get("phrase", at + i) for i in range(RUN))).alias("key"), at.alias("place")),
    )
    keys = F.when(runs, F.concat(by_word, by_run)).otherwise(by_word)
    keyed = held.select("item_id", "phrase", F.inline(keys))
    # An empty word closes each document and keeps its length, so that every document has a row.
    last = docs.sparkSession.range(1).selectExpr(
        "cast(null as bigint) item_id", "cast(null as array<string>) phrase", "xxhash64('') key", "0 place"
    )
    lookup = stored(keyed.unionByName(last), "lookup")
    blocks = lookup.count() // BLOCK + 1

    postings = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.concat(split_words(F.col("text")), F.array(F.lit(""))).alias("words"),
    ).select("row", "doc_id", "words", F.posexplode("words").alias("at", "word"))
    run = F.xxhash64("word", *(F.get("words", F.col("at") + i) for i in range(1, RUN)))
    postings = postings.select("*", F.explode(F.array(F.xxhash64("word"), run)).alias("key"))
    start = F.col("at") - F.col("place")
    there = F.when(start >= 0, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("phrase")))
    shared = F.size(F.array_intersect("there", "phrase")) >= F.ceil(F.size(F.array_distinct("phrase")) * NEAR)
    passes = [
        postings.join(F.broadcast(lookup.where(F.pmod(F.xxhash64("item_id", "phrase"), F.lit(blocks)) == block)), "key")
        .select("row", "doc_id", "at", "word", "item_id", "phrase", start.alias("start"), there.alias("there"))
        .withColumn("exact", (F.col("word") != "") & F.coalesce(F.col("there") == F.col("phrase"), F.lit(False)))
        .withColumn("near", ~F.col("exact") & (F.col("word") != "") & F.coalesce(shared, F.lit(False)))
        .where("exact or near or word = ''")
        .select("row", "doc_id", "at", "word", "item_id", "start", F.size("phrase").alias("length"), "exact", "near")
        for block in range(blocks)
    ]
    # Several passes are stored one by one, so that only one block is held in memory.
    found = passes[0] if blocks == 1 else reduce(DataFrame.union, (stored(p, "matches") for p in passes))
    per_doc = found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("word") == "", F.col("at"))).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("exact"), F.struct("start", "length"))).alias("passages"),
        F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
        F.collect_set(F.when(F.col("near"), F.col("item_id"))).alias("near"),
    )
    return per_doc.select("doc_id", "n_words", "passages", "items", F.array_except("near", "items").alias("near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    found = find_passages(docs.select(row_key().alias("doc_id"), "text"), items)
    leaks = found.where(F.size("passages") > 0).select(F.col("doc_id").alias("key"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("key"))
    return keyed.join(stored(leaks, "leaks"), "key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of the benchmark, and of which items."""
    docs, items = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    covered = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
