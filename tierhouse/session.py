"""Run-level settings shared by every job: the reporting instant and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

from tierhouse.model import DEFAULT_AS_OF

AS_OF_CONF = "tierhouse.as_of"
WAREHOUSE_CONF = "tierhouse.warehouse.dir"


def resolve_as_of(spark: SparkSession, as_of: str | dt.datetime | None = None) -> str:
    """The run's reporting instant as an ISO ``yyyy-MM-dd HH:mm:ss`` string.

    An explicit argument wins, then the session setting ``tierhouse.as_of``, then the
    model default. The string form keeps every comparison free of time-zone shifts.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    text = str(as_of).strip().replace("T", " ")
    return text if len(text) > 10 else text + " 00:00:00"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only when the
    session names none, as in a local test session, a fresh folder is created and set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tierhouse-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run.

    A configured ``tierhouse.warehouse.dir`` is used as the parent instead when set.
    """
    parent = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/tierhouse"
    path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
