"""Keys and column dependencies against a plain search over all sets of columns."""

import collections
import itertools
import random

import pytest

from tierhouse.plans import dependencies


def plain(names, rows, max_share):
    rows = set(rows)
    holds = {}
    for size in range(1, len(names) + 1):
        for known in itertools.combinations(range(len(names)), size):
            groups = collections.defaultdict(list)
            for row in rows:
                groups[tuple(row[c] for c in known)].append(row)
            for other in (None, *(c for c in range(len(names)) if c not in known)):
                best = lambda g: 1 if other is None else max(collections.Counter(r[other] for r in g).values())
                gone = len(rows) - sum(map(best, groups.values()))
                if rows and gone <= max_share * len(rows):
                    holds[known, other] = gone
    smallest = lambda k, o: not any(o == p and set(j) < set(k) for j, p in holds)
    name = lambda o: None if o is None else names[o]
    return {(",".join(names[c] for c in k), name(o), gone) for (k, o), gone in holds.items() if smallest(k, o)}


@pytest.mark.parametrize(("seed", "max_share"), [(1, 0), (2, 0.05), (3, 0.2)])
def test_random_tables(spark, seed, max_share):
    draw = random.Random(seed)
    rows = []
    for _ in range(200):
        a, b = draw.choice([None, "", "A", "a", "a ", "x"]), draw.randrange(8)
        c = b // 2 if draw.random() < 0.97 else None
        rows.append((a, b, c, f"{a}{b}" if draw.random() < 0.98 else "odd", draw.randrange(60)))
    rows += rows[:50]  # repeated rows count once
    names = ["a", "b.b", "c", "d", "e"]
    table = spark.createDataFrame(rows, "a string, `b.b` int, c int, d string, e int")
    assert set(dependencies.column_dependencies(table, max_share)) == plain(names, rows, max_share)


def test_table_without_rows_and_with_one(spark):
    table = spark.createDataFrame([(None, 1)], "a string, b int")
    assert set(dependencies.column_dependencies(table)) == {("a", None, 0), ("a", "b", 0), ("b", None, 0), ("b", "a", 0)}
    assert dependencies.column_dependencies(table.limit(0)) == []
