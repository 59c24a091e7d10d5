"""Finding credentials in texts, by their form and by the randomness of their characters."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.tables import read_table, stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Fewest characters of an assigned value.
ASSIGNED = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Stretches long enough for the tests to tell random characters from words.
STRETCH = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+=*"

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings by name: what a stretch must look like, and the alphabet its characters are drawn from.
#: The first that fits is taken.
ENCODINGS = {
    "decimal": (r"^[0-9]+$", _DIGITS),
    "hex": (r"^[0-9a-f]+$", _DIGITS + "abcdef"),
    "upper hex": (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    "lower": (r"^[a-z]+$", _LOWER),
    "base32": (r"^[A-Z2-7]+=*$", _UPPER + "234567"),
    "upper": (r"^[A-Z0-9]+$", _UPPER + _DIGITS),
    "base36": (r"^[a-z0-9]+$", _LOWER + _DIGITS),
    "base62": (r"^[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS),
    "base64": (r"^[A-Za-z0-9+/]+=*$", _UPPER + _LOWER + _DIGITS + "+/"),
    "base64url": (r"", _UPPER + _LOWER + _DIGITS + "-_"),
}
#: Encodings that hold secrets. Random-looking plain numbers are mostly identifiers.
SECRET = [name for name in ENCODINGS if name != "decimal"]
#: Share of non-random stretches among those reported that is accepted.
FALSE_DISCOVERIES = 0.05
BINS = 20
#: Standard deviations by which the bins may differ from an even filling before strings count as not random.
DOUBT = 2
#: Fewest random strings of a class from which its share of words can be told.
ENOUGH = 100
#: Kinds of spans in the order in which they are listed at the same start.
KINDS = ("assign", "access", "hex", "random")
LONGEST_CLASS = 16
#: Matches of a text that are placed in one go.
SMALLEST_BLOCK = 64


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(array: Column) -> Column:
    """``array`` cut into blocks of about the square root of its size, so that steps over blocks stay cheap on long ones."""
    size = F.greatest(F.lit(SMALLEST_BLOCK), F.ceil(F.sqrt(F.size(array))).cast("int"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), size), lambda at: F.slice(array, at, size))


def spans(text: Column, kind: str, pattern: str, value_group: int = 0, least: int = 0) -> Column:
    """All leftmost, non-overlapping matches as (start, end, kind, value), counted in characters.

    Matches whose ``value_group`` is shorter than ``least`` are dropped after matching. The text
    between matches gives their places; it is split only where there is a match. Places are
    summed up within blocks of matches, each from where the one before ends.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    length = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def step(state: Column, part: Column) -> Column:
        start, end = state["at"] + F.length(part["gap"]), state["at"] + length(part)
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        keep = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        more = F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    def walk(parts: Column, start: Column) -> Column:
        return F.aggregate(parts, F.struct(start.alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    def place(state: Column, block: Column) -> Column:
        end = state["at"] + F.aggregate(block, F.lit(0), lambda total, part: total + length(part))
        return F.struct(end.alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def walk_all(blocks: Column) -> Column:
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, first, place, lambda s: s["starts"]), walk))

    return F.when(text.rlike(pattern), once(once(parts, in_blocks), walk_all)).otherwise(none)


def apart_from(known: Column, found: Column) -> Column:
    """Spans of ``found`` that overlap none of ``known``, which is sorted by start.

    Only blocks of known spans that reach over a span are compared with it one by one.
    """
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def bounded(block: Column) -> Column:
        start, end = (edge(F.transform(block, lambda k: k[name])) for name, edge in (("start", F.array_min), ("end", F.array_max)))
        return F.struct(start.alias("start"), end.alias("end"), block.alias("spans"))

    def free(blocks: Column) -> Column:
        hit = lambda s: F.exists(blocks, lambda b: F.coalesce(overlaps(b, s), F.lit(False)) & F.exists(b["spans"], lambda k: overlaps(k, s)))
        return F.filter(found, lambda s: ~hit(s))

    return F.when((F.size(known) == 0) | (F.size(found) == 0), found).otherwise(once(F.transform(in_blocks(known), bounded), free))


def in_order(found: Column) -> Column:
    """Spans as (start, end, kind), sorted by start and then by kind."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(found, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"].alias("end")))
    return F.transform(
        F.array_sort(keyed),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["col2"] - 1).alias("kind")),
    )


def _encoding(value: Column) -> Column:
    name = F.lit(list(ENCODINGS)[-1])
    for encoding, (pattern, _) in list(ENCODINGS.items())[-2::-1]:
        name = F.when(value.rlike(pattern), encoding).otherwise(name)
    return name


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def randomness(value: Column, alphabet: Column) -> Column:
    """How likely characters drawn evenly from ``alphabet`` are to look less even than ``value`` (0 to 1).

    Three tests are standardized under even draws and their squares added: chi-squared of the
    character counts, number of runs within the alphabet's halves, and correlation between
    neighbours. Words score near 0; random strings score anything alike often.
    """
    n, k = F.length(value).cast("double"), F.length(alphabet).cast("double")
    letters = F.filter(F.split(value, ""), lambda c: c != "")
    sum_of = lambda array, term: F.aggregate(array, F.lit(0.0), lambda total, x: total + term(x))
    squares = sum_of(F.array_distinct(letters), lambda c: F.pow(n - F.length(F.replace(value, c)), 2.0))
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    codes = F.transform(letters, lambda c: F.instr(alphabet, c) - 1)
    neighbours = F.zip_with(F.slice(codes, 2, F.length(value)), F.slice(codes, 1, F.length(value) - 1), _pair)
    a, b = (lambda pair: pair["a"]), (lambda pair: pair["b"])
    changes = sum_of(neighbours, lambda p: ((a(p) * 2 < k) != (b(p) * 2 < k)).cast("double"))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    serial = sum_of(neighbours, lambda p: (a(p) - mean) * (b(p) - mean)) / (variance * F.sqrt(n - 1))

    # Only too much unevenness speaks against random characters, so an even spread adds nothing.
    total = F.pow(F.greatest(uneven, F.lit(0.0)), 2.0) + F.pow(runs, 2.0) + F.pow(serial, 2.0)
    z = (F.pow(total / 3, 1 / 3) - (1 - 2 / 27)) / math.sqrt(2 / 27)  # cube root of a chi-squared sum is near normal
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def lowest_reported(counts: list[int]) -> int:
    """The lowest bin to report, from the number of distinct stretches in each bin of ``randomness``.

    Random strings fill all bins alike, so twice the upper half says how many there are. What
    a bin range holds beyond its share of these is not random. Few strings fill the bins unevenly
    by chance, so an excess counts only beyond ``DOUBT`` standard deviations: a string that is
    alone is reported from bin 1 on. Bin 0, where words are, needs ``ENOUGH`` random strings.
    """
    random = 2 * sum(counts[BINS // 2 :])
    for low in range(0 if random >= ENOUGH else 1, BINS // 2):
        reported, share = sum(counts[low:]), 1 - low / BINS
        chance = DOUBT * math.sqrt(reported * (2 * share - 1)) if low else 0
        if reported - random * share <= FALSE_DISCOVERIES * reported + chance:
            return low
    return BINS // 2


def _cutoffs(stretches: DataFrame) -> dict[tuple[str, int], int]:
    """The lowest reported bin of ``randomness`` by encoding and length class.

    Shorter strings are harder to tell apart, so each length class has its own cutoff. Copies
    of a string say nothing new about its class and count once. The counts cover the
    whole corpus and have a fixed number of rows.
    """
    held: dict[tuple[str, int], list[int]] = {}
    distinct = stretches.groupBy("encoding", "length_class", "bin").agg(F.count_distinct("value_hash"))
    for encoding, length, bin_, n in distinct.collect():
        held.setdefault((encoding, length), [0] * BINS)[bin_] = n
    return {key: lowest_reported(counts) for key, counts in held.items()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``random`` for every row of ``docs`` (doc_id, text).

    ``known`` holds the spans (start, end, kind) of credentials told by their form: values assigned
    to a name such as ``password`` (kind ``assign``), access keys (``access``) and long hexadecimal
    strings (``hex``), sorted by start. ``random`` holds further stretches that pass the randomness
    tests and touch none of these. A NULL text counts as an empty one, which has none.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(
        spans(text, "assign", ASSIGN, 1, ASSIGNED), spans(text, "access", ACCESS), spans(text, "hex", HEX)
    )
    rows = docs.select("doc_id", in_order(known).alias("known"), spans(text, "random", STRETCH).alias("stretches"))
    rows = rows.withColumn("stretches", apart_from(F.col("known"), F.col("stretches")))

    def tested(s: Column) -> Column:
        encoding = _encoding(s["value"])
        alphabets = F.create_map(*(F.lit(x) for name, (_, letters) in ENCODINGS.items() for x in (name, letters)))
        value = F.rtrim(s["value"], F.lit("="))
        return F.struct(
            *(s[c].alias(c) for c in ("start", "end", "kind")),
            encoding.alias("encoding"),
            F.xxhash64(value).alias("value_hash"),
            F.least(F.floor(F.length(value) / 4), F.lit(LONGEST_CLASS)).cast("int").alias("length_class"),
            F.least(F.floor(randomness(value, alphabets[encoding]) * BINS), F.lit(BINS - 1)).cast("int").alias("bin"),
        )

    rows = stored(
        rows.select(
            "doc_id",
            "known",
            F.transform("stretches", tested).alias("stretches"),
        ),
        "secrets",
    )
    cutoffs = _cutoffs(rows.where(F.size("stretches") > 0).select(F.inline("stretches")))
    cutoffs = {key: low for key, low in cutoffs.items() if key[0] in SECRET}
    random = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    if cutoffs:
        lowest = F.create_map(*(F.lit(x) for (name, length), low in cutoffs.items() for x in (f"{name} {length}", low)))
        passed = F.filter(
            "stretches",
            lambda s: F.coalesce(s["bin"] >= lowest[F.concat_ws(" ", s["encoding"], s["length_class"])], F.lit(False)),
        )
        random = F.transform(passed, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind"))))
    return rows.select("doc_id", "known", random.alias("random"))


def listed(spans_: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the credentials in every document."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, KINDS[:3]),
        F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(in_order(F.concat("known", "random"))).alias("spans"),
    )
