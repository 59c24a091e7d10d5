"""Readers for the raw tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.model import BRONZE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``.

    Raw tables are read with their declared column order; Catalyst prunes the columns a
    query does not use and pushes its filters into the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    if name in BRONZE_SCHEMAS:
        wanted = [c.strip().split(" ")[0] for c in BRONZE_SCHEMAS[name].split(",")]
        df = df.select(*wanted)
    return df
