"""Reading corpus tables and storing intermediate results where every executor can reach them."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the cluster's shared folder that nothing else uses."""
    return f"{shared_dir(spark)}/corpus/{purpose}-{uuid.uuid4().hex[:12]}"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder`` and the folder's path in it, for files that tasks write themselves."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def stored(df: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """The rows of ``df``, written once to the shared folder and read from there.

    Later steps restart from the files when an executor is lost, and costly steps run once
    however often the result is used. ``codec`` compresses the files; by default the session's codec does.
    """
    path = new_folder(df.sparkSession, purpose)
    writer = df.write.option("compression", codec) if codec else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; else Spark chooses the join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def row_key() -> Column:
    """Tells rows (doc_id, text) apart where ids are NULL or repeated; sorts by doc_id, NULL last, then by text hash."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())
