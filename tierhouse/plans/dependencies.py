"""Natural keys of tables, and which columns determine others, found from the rows despite some dirty ones.

Sets of columns are searched by size, smallest first. A set that determines a column ends the search for larger
sets that determine it, and nothing larger than a key is looked at. All sets of one size are counted together in one job.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import model
from tierhouse.session import new_work_dir, shuffle_partitions
from tierhouse.sources.tables import read_table

RESULT = "table_name STRING, determinant STRING, dependent STRING, violations BIGINT"
#: Stands for the whole row where a set is tested as a key.
ROW = -1
#: Tests are screened on one in so many values of a column, then on more.
SHARES = (16, 4)
#: The column numbers of a determinant, and of the column it may determine.
Test = tuple[tuple[int, ...], int]


def _in_share(column: int, share: int) -> Column:
    """Whether a row belongs to the share of a column's values that tests are screened on."""
    return F.pmod(F.xxhash64(f"c{column}"), F.lit(share)) == 0


def _kept_rows(rows: DataFrame, tests: list[Test], screens: list[int], share: int = 1) -> list[int]:
    """For each test, the most rows that can stay without a violation.

    ``rows`` has the columns as text, named c0, c1 and so on. A test with a column in ``screens`` sees only a share of
    that column's values; with ``ROW`` there, it sees all rows. Rows are first counted for each combination of a test's
    columns, which tests over the same columns share; these counts then go to each determinant's groups. Both steps
    add up before they shuffle, so a value that many rows share does no harm.
    """
    uses = defaultdict(list)
    for test, ((known, other), screen) in enumerate(zip(tests, screens)):
        columns = tuple(sorted({*known, other} - {ROW}))
        uses[screen, columns].append((test, [columns.index(c) for c in known], other == ROW))
    chosen = defaultdict(list)
    for number, (screen, columns) in enumerate(uses):
        values = F.array(*[F.col(f"c{c}") for c in columns])
        chosen[screen].append(F.struct(F.lit(number).alias("number"), values.alias("values")))
    nothing = F.array().cast("ARRAY<STRUCT<number: INT, values: ARRAY<STRING>>>")
    sets = [F.array(*found) if c == ROW else F.when(_in_share(c, share), F.array(*found)).otherwise(nothing) for c, found in chosen.items()]
    counts = rows.select(F.inline(F.flatten(F.array(*sets)))).groupBy("number", "values").agg(F.count("*").alias("n"))
    places = rows.sparkSession.createDataFrame(
        [(number, *use) for number, found in enumerate(uses.values()) for use in found],
        "number INT, test INT, places ARRAY<INT>, is_key BOOLEAN",
    )
    known = F.transform("places", lambda place: F.get("values", place)).alias("known")
    most = F.max(F.when(F.col("is_key"), 1).otherwise(F.col("n"))).alias("kept")  # one row of each group, or its commonest value
    groups = counts.join(F.broadcast(places), "number").groupBy("test", known).agg(most)
    kept = {r["test"]: r["kept"] for r in groups.groupBy("test").agg(F.sum("kept").alias("kept")).collect()}
    return [kept.get(test, 0) for test in range(len(tests))]


def column_dependencies(table: DataFrame, max_share: float = 0.01) -> list[tuple[str, str | None, int]]:
    """The smallest determinants of every column, and the smallest keys, of a table without its repeated rows.

    Returns (determinant, dependent, violations): column names joined by commas, the determined column or None for a
    key, and the fewest rows whose removal makes it hold exactly, at most ``max_share`` of all. NULL equals NULL.
    The result has no entry for a table without rows. Columns are compared as text.
    """
    spark, names = table.sparkSession, table.columns
    path = f"{new_work_dir(spark, 'dependencies')}/rows"
    texts = [F.col(f"`{name}`").cast("string").alias(f"c{c}") for c, name in enumerate(names)]
    table.distinct().select(*texts).write.parquet(path)
    # Each row is counted many times below, so even a small table is worth spreading over all tasks.
    rows = spark.read.parquet(path).repartition(shuffle_partitions(spark))
    columns = range(len(names))
    measures = [F.count_if(_in_share(c, share)) for share in SHARES for c in columns] + [F.approx_count_distinct(f"c{c}") for c in columns]
    total, *measured = rows.agg(F.count("*"), *measures).first()
    values = measured[-len(names) :]
    most = Fraction(str(max_share)) * total
    found: list[tuple[tuple[int, ...], int, int]] = []
    for size in range(1, len(names) + 1) if total else ():
        holds = lambda known, other: any(o == other and set(k) <= set(known) for k, o, _ in found)
        open_sets = [known for known in combinations(columns, size) if not holds(known, ROW)]
        tests = [(k, o) for k in open_sets for o in (ROW, *columns) if o not in k and not holds(k, o)]
        # Groups that stay whole need no more removals than all groups, so a share of them refutes most tests.
        for step, share in enumerate(SHARES):
            screens = [max(known, key=lambda c: values[c]) for known, _ in tests]
            kept = _kept_rows(rows, tests, screens, share) if tests else []
            seen = [measured[step * len(names) + c] for c in screens]
            tests = [test for test, n, stay in zip(tests, seen, kept) if n - stay <= most]
        kept = _kept_rows(rows, tests, [ROW] * len(tests)) if tests else []
        found += [(*test, total - kept[i]) for i, test in enumerate(tests) if total - kept[i] <= most]
    return [(",".join(names[c] for c in known), None if other == ROW else names[other], gone) for known, other, gone in found]


def raw_table_dependencies_from(spark: SparkSession, root: str, max_share: float = 0.01) -> DataFrame:
    """Keys and column dependencies of the six raw tables."""
    found = [(name, *row) for name in model.RAW_TABLES for row in column_dependencies(read_table(spark, root, name), max_share)]
    return spark.createDataFrame(found, RESULT)
