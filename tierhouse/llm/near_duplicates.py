"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.components import connected_components
from tierhouse.llm.tables import read_table, row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Pieces that a fingerprint is cut into. Two fingerprints at most MAX_BITS apart agree on all pieces but MAX_BITS.
PIECES = 11
#: Children of a node in the index over one shared pattern.
FANOUT = 8


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority over the hashes of its word shingles."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    n = min(words, len(tokens))
    grams = map(b" ".join, zip(*(tokens[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64, len(tokens) - n + 1)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):  # a long text's bits are not all held at once
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column, as a signed bigint with the same bits."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return run(text.cast("binary"))


def _gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in the Gray sequence, in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def shared_patterns(max_bits: int = MAX_BITS, pieces: int = PIECES) -> list[int]:
    """Masks such that any two fingerprints at most ``max_bits`` apart agree under at least one."""
    cuts = np.linspace(0, 64, pieces + 1).astype(int)
    whole = (1 << 64) - 1
    masks = []
    for free in combinations(range(pieces), max_bits):
        mask = whole
        for i in free:
            mask ^= (1 << int(cuts[i + 1])) - (1 << int(cuts[i]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at most ``max_bits`` apart among fingerprints in Gray order.

    Runs of neighbours form nodes that keep the bits all their members share. Descending from
    the top, a pair of nodes is dropped once their shared bits alone differ too often.
    """
    ones, zeros = [prints], [~prints]
    while len(ones[-1]) > 1:
        for side in (ones, zeros):
            pad = np.pad(side[-1], (0, -len(side[-1]) % FANOUT), mode="edge")
            side.append(np.bitwise_and.reduce(pad.reshape(-1, FANOUT), axis=1))
    left = right = np.zeros(1, np.int64)
    steps = np.arange(FANOUT)
    for one, zero in zip(ones[-2::-1], zeros[-2::-1]):
        a = np.repeat(left * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(steps, FANOUT), len(left))
        b = np.repeat(right * FANOUT, FANOUT * FANOUT) + np.tile(steps, FANOUT * len(left))
        keep = (a <= b) & (b < len(one))
        a, b = a[keep], b[keep]
        apart = np.bitwise_count((one[a] & zero[b]) | (zero[a] & one[b]))
        left, right = a[apart <= max_bits], b[apart <= max_bits]
    return left[left < right], right[left < right]


def _spanning_links(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close within each node: at most one per fingerprint, to the first it reaches."""
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
    sizes = np.diff(np.r_[starts, len(nodes)])
    pairs = []
    twos = starts[sizes == 2]  # by far the most common; compared all at once
    twos = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_bits]
    pairs.append((twos, twos + 1))
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        a, b = close_pairs(prints[start : start + size], max_bits)
        pairs.append((start + a, start + b))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    first = np.arange(len(nodes))
    while True:
        low = np.minimum(first[a], first[b])
        if (low == first[a]).all() and (low == first[b]).all():
            break
        np.minimum.at(first, first[a], low)
        np.minimum.at(first, first[b], low)
        first = first[first]
    linked = np.flatnonzero(first != np.arange(len(nodes)))
    return prints[first[linked]], prints[linked]


def _link_batches(max_bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for frame in frames:
            nodes = np.r_[nodes, frame["node"].to_numpy(np.int64)]
            prints = np.r_[prints, frame["print"].to_numpy(np.int64).view(np.uint64)]
            if not len(nodes):
                continue
            whole = np.searchsorted(nodes, nodes[-1])  # the last node may go on in the next batch
            a, b = _spanning_links(nodes[:whole], prints[:whole], max_bits) if whole else (prints[:0], prints[:0])
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
            nodes, prints = nodes[whole:], prints[whole:]
        if len(nodes):
            a, b = _spanning_links(nodes, prints, max_bits)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, pieces: int = PIECES) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    The upper nodes of the index are the patterns that fingerprints share under each mask of
    ``shared_patterns``; every close pair meets under at least one. Nodes are spread over
    the cluster and their members sorted by Gray rank for ``close_pairs``. The free bits of
    a mask bound a node's size (4,096 with the defaults), whatever the corpus holds.
    """
    masks = F.array(*(F.lit(m).cast("long") for m in shared_patterns(max_bits, pieces)))
    nodes = prints.select("print", F.posexplode(masks).alias("mask_no", "mask")).select(
        F.xxhash64("mask_no", F.col("mask").bitwiseAND(F.col("print"))).alias("node"), "print"
    )
    placed = nodes.repartition("node").sortWithinPartitions("node", _gray_rank(F.col("print")))
    return placed.mapInPandas(_link_batches(max_bits), "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest doc_id its fingerprint is linked to.

    One row per row of ``docs`` (doc_id, text). Documents link when their fingerprints differ
    in at most ``max_bits`` bits, and groups are closed under links. Texts without words,
    NULL included, have fingerprint 0 and link like any other. Rows with a NULL doc_id take
    part, but never name a group that has another id.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "print")
    linked = distinct.join(groups, "print")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("print", "component_id")
    ids = distinct.join(named, "print", "left").select("print", F.coalesce("component_id", "first_id").alias("component_id"))
    ids = stored(ids, "group-ids")  # joined from files, so that Spark can split a fingerprint that very many rows share
    return prints.join(ids, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each group of near-duplicates.

    Every group keeps one row, also where ids are NULL or stand for several texts.
    """
    groups = group_near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    groups = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
