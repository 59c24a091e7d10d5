"""Exact search for the vectors with the highest inner products, by dual-tree descent."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.llm.tables import read_table, stored

#: Queries that are broadcast at once, and vectors that a task indexes at once.
QUERY_BLOCK = 20_000
DATA_BLOCK = 16_384
LEAF = 128
#: Most balls of half the radius that a ball is split into; vectors that need more have no clusters to tell apart.
CHILDREN = 128
#: Queries and vectors of a leaf that are scored at once.
SCORED = (1024, 512)
NOTHING = np.iinfo(np.int64).min
#: Whole numbers up to here are exact as floating-point numbers.
EXACT = 2.0**53


@dataclass
class Node:
    """A ball of a cover tree: every point in ``rows`` lies within ``radius`` of ``centre``, and none is longer than ``longest``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    longest: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int = 0) -> Node:
    """Balls within balls over ``points``; the centre of each is the point with that number.

    Children have at most half their parent's radius. Their centres are chosen one by one, each the farthest from
    those before it. A ball that ``CHILDREN`` such balls cannot cover stays whole.
    """
    rows = np.arange(len(points)) if rows is None else rows
    apart = np.linalg.norm(points[rows] - points[centre], axis=1)
    longest = float(np.linalg.norm(points[rows], axis=1).max())
    node = Node(rows, points[centre], float(apart.max()), longest, [])
    if len(rows) <= LEAF or not node.radius:
        return node
    centres, owner, nearest = [centre], np.zeros(len(rows), int), apart
    while nearest.max() > node.radius / 2:
        if len(centres) == CHILDREN:
            return node
        centres.append(rows[nearest.argmax()])
        new = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
        owner[new < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, new)
    node.children = [cover_tree(points, rows[owner == number], own) for number, own in enumerate(centres)]
    return node


class Search:
    """The best ``k`` scores found so far for a block of queries."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.ids, self.points, self.k = ids, points, k
        self.tree = cover_tree(points)
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.zeros((len(ids), k), np.int64)
        self.scored = 0  # pairs whose inner product was computed

    def add(self, ids: np.ndarray, points: np.ndarray) -> None:
        """Take in a block of data vectors."""
        tree = cover_tree(points)
        if np.abs(self.points).max() * np.abs(points).max() * points.shape[1] < EXACT:
            queries, data_points = self.points, points
        else:  # slower, but exact
            queries, data_points = self.points.astype(np.int64), points.astype(np.int64)
        stack = [(self._bound(self.tree, tree), self.tree, tree)]
        while stack:
            bound, query, data = stack.pop()
            if bound < self.scores[query.rows, -1].min():
                continue  # no pair can reach the worst kth score of this group of queries
            if query.children:  # each group of queries then meets its most promising vectors first
                pairs = [(part, data) for part in query.children]
            elif data.children:
                pairs = [(query, part) for part in data.children]
            else:
                self._score(query.rows, data.rows, queries, data_points, ids)
                continue
            stack += sorted(((self._bound(q, d), q, d) for q, d in pairs), key=lambda x: x[0])

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray, queries: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        """Scores all pairs of two leaves, in slices of bounded size."""
        self.scored += len(query_rows) * len(data_rows)
        for q in range(0, len(query_rows), SCORED[0]):
            mine = query_rows[q : q + SCORED[0]]
            for d in range(0, len(data_rows), SCORED[1]):
                theirs = data_rows[d : d + SCORED[1]]
                self._keep_best(mine, ids[theirs], (queries[mine] @ points[theirs].T).astype(np.int64))

    @staticmethod
    def _bound(query: Node, data: Node) -> float:
        """The highest inner product that any point of one ball can have with any of the other.

        It is a sum of rounded numbers, so a margin is added that keeps exact ties with it.
        """
        between = float(query.centre @ data.centre)
        far, away = float(np.linalg.norm(query.centre)), float(np.linalg.norm(data.centre))
        by_data = between + far * data.radius + query.radius * data.longest
        by_query = between + away * query.radius + data.radius * query.longest
        margin = 1 + 1e-12 * (far + query.radius) * (away + data.radius)
        return min(by_data, by_query, query.longest * data.longest) + margin

    def _keep_best(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = (scores >= self.scores[queries, -1:]) & (self.ids[queries][:, None] != ids)
        row, column = np.nonzero(keep)
        if not len(row):
            return
        held_row, held = np.nonzero(self.scores[queries] != NOTHING)
        rows = np.r_[row, held_row]
        values = np.r_[scores[row, column], self.scores[queries][held_row, held]]
        names = np.r_[ids[column], self.found[queries][held_row, held]]
        order = np.lexsort((names, -values, rows))
        rows, values, names = rows[order], values[order], names[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = rank < self.k
        self.scores[queries[rows[best]], rank[best]] = values[best]
        self.found[queries[rows[best]], rank[best]] = names[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _search_partition(shared, k: int, width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Search(*shared.value, k)
        held, count = [], 0
        for frame in frames:
            held.append((frame["vec_id"].to_numpy(np.int64), _matrix(frame["vector"], width)))
            count += len(frame)
            if count >= DATA_BLOCK:
                search.add(*(np.concatenate(x) for x in zip(*held)))
                held, count = [], 0
        if count:
            search.add(*(np.concatenate(x) for x in zip(*held)))
        query, place = np.nonzero(search.scores != NOTHING)
        yield pd.DataFrame(
            {
                "query_id": search.ids[query],
                "vec_id": search.found[query, place],
                "score": search.scores[query, place],
            }
        )

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of integers. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. A vector is never its own neighbour.
    A repeated query id counts once, with its smallest vector; a repeated row of ``vectors`` is a
    candidate each time. Shorter vectors count as if filled up with zeros. Scores must fit a bigint.
    Queries are broadcast in blocks of bounded size, one after another; every task searches its share
    of the vectors for all of a block, and only the best ``k`` of each share are compared across tasks.
    """
    spark = vectors.sparkSession
    queries = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    total, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = total // QUERY_BLOCK + 1
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if rows.empty:
            continue
        shared = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"], width)))
        found = vectors.mapInPandas(_search_partition(shared, k, width), "query_id long, vec_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        answers = answers.union(stored(ranked.select(answers.columns), "nearest"))
        shared.destroy()  # its answers are stored, so the next block finds the memory free
    return answers


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every embedding whose id is divisible by 100.

    Components are scaled to integers, so scores are exact. Vectors that are NULL, or hold a
    component that is NULL or not finite, take no part.
    """
    whole = lambda x: F.floor(x.cast("double") * 1024).cast("long")
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = (
        read_table(spark, sf_dir, "embeddings")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select("vec_id", F.transform("embedding", whole).alias("vector"))
    )
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10)
