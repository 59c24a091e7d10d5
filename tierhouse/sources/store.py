"""Layer tables with safe full replacement, on any Hadoop-compatible file system.

A table lives in ``<root>/<layer>/<table>/``. Each load writes its rows into a fresh
folder ``v<stamp>-<id>/``; only when that write has succeeded is the new version
published by creating the marker ``_commits/v<stamp>-<id>``, which lists the folders
(parts) that make up the table. A full refresh lists only its own folder; an append
lists the previous parts plus its own, so growing a large table never rewrites it.
Readers take the newest committed version, so a load that fails midway leaves the
previous contents in place and a reader never sees a half-written table. Old parts stay
until a retention job outside this library removes them; only those written by the same
object can be removed here (:meth:`LayerStore.remove_replaced`).

Keyed tables that take upserts are stored in hash buckets of their key
(:meth:`LayerStore.replace_bucketed`, :meth:`LayerStore.upsert_bucketed`): an upsert
rewrites only the buckets its changed keys fall in, and the new version lists the old
folders of every other bucket, so the cost of a small upsert does not grow with the
table.

The sales fact is stored in slices by month instead, and a change rewrites only the months
it falls in (:meth:`LayerStore.replace_slices`).

Published tables are also registered in the session's catalog: ``<layer>.<table>`` is a view
of all parts of the current version, and every commit renews it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
BUCKET = "__bucket"


class LayerStore:
    """Versioned Parquet tables under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._own: list[str] = []

    # ---- paths -------------------------------------------------------------------
    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _commit_dir(self, layer: str, table: str) -> str:
        return f"{self.table_dir(layer, table)}/{COMMITS}"

    @staticmethod
    def _new_version() -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    # ---- reading -----------------------------------------------------------------
    def versions(self, layer: str, table: str) -> list[str]:
        """Committed versions, oldest first."""
        path = self._Path(self._commit_dir(layer, table))
        if not self._fs.exists(path):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(path))

    def current(self, layer: str, table: str) -> str | None:
        """Name of the newest committed version, or None."""
        found = self.versions(layer, table)
        return found[-1] if found else None

    def parts(self, layer: str, table: str) -> list[str]:
        return list(self.commit_info(layer, table).get("parts", []))

    def commit_info(self, layer: str, table: str) -> dict:
        found = self.versions(layer, table)
        if not found:
            return {}
        stream = self._fs.open(self._Path(f"{self._commit_dir(layer, table)}/{found[-1]}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text) if text else {}

    def exists(self, layer: str, table: str) -> bool:
        return self.current(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        info = self.commit_info(layer, table)
        if not info:
            raise FileNotFoundError(f"{layer}.{table} has no committed version under {self.root}")
        parts = info.get("parts", [])
        if not parts:
            raise FileNotFoundError(f"{layer}.{table} has a committed version with no rows; use read_table")
        return self.spark.read.parquet(*parts)

    # ---- writing -----------------------------------------------------------------
    def write_version(self, df: DataFrame, layer: str, table: str, file_rows: int = 0) -> str:
        """Writes ``df`` as a new, not yet published version, in files of at most ``file_rows``; returns its folder."""
        path = self.new_folder(layer, table)
        df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).parquet(path)
        return path

    def new_folder(self, layer: str, table: str) -> str:
        """A path for a new version's rows."""
        self._own.append(f"{self.table_dir(layer, table)}/{self._new_version()}")
        return self._own[-1]

    def subfolders(self, path: str) -> list[str]:
        """The folders in ``path``; none if it is missing."""
        if not self._fs.exists(self._Path(path)):
            return []
        return sorted(f"{path}/{st.getPath().getName()}" for st in self._fs.listStatus(self._Path(path)) if st.isDirectory())

    def remove_replaced(self, layer: str, table: str) -> None:
        """Removes folders that this object wrote and that the table no longer lists; call it once no reader uses them.

        Folders written by other runs stay until a retention job removes them.
        """
        parts = self.parts(layer, table)
        for path in [p for p in self._own if p.startswith(f"{self.table_dir(layer, table)}/")]:
            if not any(part == path or part.startswith(f"{path}/") for part in parts):
                self._fs.delete(self._Path(path), True)
                self._own.remove(path)

    def commit(
        self, layer: str, table: str, version_path: str, info: dict | None = None, keep_parts: bool = False,
        register: bool = True,
    ) -> None:
        """Publishes a written folder as the next version: creates its commit marker.

        With ``keep_parts`` the new version is the previous one plus this folder.
        """
        name = version_path.rstrip("/").rsplit("/", 1)[-1]
        parts = (self.parts(layer, table) if keep_parts else []) + [version_path]
        body = dict(info or {}, parts=parts)
        marker = self._Path(f"{self._commit_dir(layer, table)}/{name}")
        out = self._fs.create(marker, False)
        try:
            out.write(bytearray(json.dumps(body).encode("utf-8")))
        finally:
            out.close()
        if register:
            self._register(layer, table, parts)

    def replace(self, df: DataFrame, layer: str, table: str, info: dict | None = None) -> str:
        """Full refresh: writes a new version and publishes it only if the write succeeded."""
        path = self.write_version(df, layer, table)
        self.commit(layer, table, path, info)
        return path

    def append_rows(self, df: DataFrame, layer: str, table: str, info: dict | None = None) -> str:
        """Adds rows as a new part; the table's earlier parts stay as they are."""
        path = self.write_version(df, layer, table)
        self.commit(layer, table, path, info, keep_parts=True)
        return path

    def adopt(self, layer: str, table: str, path: str, info: dict | None = None) -> None:
        """Publishes existing Parquet data at ``path`` as the table's contents, without copying."""
        self.publish(layer, table, [path], info, register=False)

    def publish(self, layer: str, table: str, parts: list[str], info: dict | None = None, register: bool = True) -> None:
        """Makes the Parquet folders ``parts`` the table's contents, as a version newer than all before it."""
        marker = self._Path(f"{self._commit_dir(layer, table)}/{self._new_version()}")
        out = self._fs.create(marker, False)
        try:
            out.write(bytearray(json.dumps(dict(info or {}, parts=parts)).encode("utf-8")))
        finally:
            out.close()
        if register:
            self._register(layer, table, parts)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Adds rows as new files of an append-only table (used for audit logs)."""
        df.write.mode("append").parquet(self.table_dir(layer, table))

    def read_appended(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.table_dir(layer, table))

    def create_empty(self, layer: str, table: str, schema: T.StructType) -> str | None:
        """Publishes an empty first version when the table has none; keeps existing data.

        A catalog entry that exists already, also one of another warehouse, stays as it is.
        """
        if self.exists(layer, table):
            return None
        path = self.write_version(self.spark.createDataFrame([], schema), layer, table)
        listed = self.register and self.spark.catalog.tableExists(f"{layer}.{table}")
        self.commit(layer, table, path, register=not listed)
        return path

    # ---- bucketed tables -----------------------------------------------------------
    @staticmethod
    def bucket_of(key: str, buckets: int):
        return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")

    def bucket_count(self, layer: str, table: str, buckets: int | None = None) -> int:
        """The table's bucket count: as stored, else as given, else the shuffle partitions."""
        stored = self.commit_info(layer, table).get("bucket_count")
        if stored:
            return int(stored)
        return int(buckets or self.spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def _write_buckets(self, df: DataFrame, layer: str, table: str, key: str, buckets: int) -> tuple[str, dict]:
        path = f"{self.table_dir(layer, table)}/{self._new_version()}"
        tagged = df.withColumn(BUCKET, self.bucket_of(key, buckets))
        # One writer per bucket, so each bucket is one file rather than one per task.
        tagged.repartition(buckets, BUCKET).write.partitionBy(BUCKET).parquet(path)
        return path, self._found_buckets(path)

    def _found_buckets(self, path: str) -> dict[str, list[str]]:
        found = {}
        for st in self._fs.listStatus(self._Path(path)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{BUCKET}="):
                found[name.split("=", 1)[1]] = [f"{path}/{name}"]
        return found

    def _commit_buckets(self, layer: str, table: str, path: str, by_bucket: dict, info: dict, schema: T.StructType) -> None:
        parts = [p for b in sorted(by_bucket, key=int) for p in by_bucket[b]]
        name = path.rstrip("/").rsplit("/", 1)[-1]
        body = dict(info, parts=parts, buckets=by_bucket)
        marker = self._Path(f"{self._commit_dir(layer, table)}/{name}")
        out = self._fs.create(marker, False)
        try:
            out.write(bytearray(json.dumps(body).encode("utf-8")))
        finally:
            out.close()
        self._register(layer, table, parts, schema)

    def read_table(self, layer: str, table: str, schema: T.StructType | str) -> DataFrame:
        """Reads a table that may have no rows yet in any bucket (then an empty frame)."""
        if self.parts(layer, table):
            return self.read(layer, table)
        return self.spark.createDataFrame([], schema)

    def replace_bucketed(
        self, df: DataFrame, layer: str, table: str, key: str, buckets: int | None = None, info: dict | None = None
    ) -> None:
        """Full refresh of a keyed table, stored in hash buckets of ``key``.

        The bucket count is the table's own once it exists (see :meth:`bucket_count`).
        """
        buckets = self.bucket_count(layer, table, buckets)
        path, found = self._write_buckets(df, layer, table, key, buckets)
        self._commit_buckets(layer, table, path, found, dict(info or {}, bucket_key=key, bucket_count=buckets), df.schema)

    def upsert_bucketed(
        self, changed: DataFrame, changed_keys: DataFrame, layer: str, table: str, key: str,
        buckets: int | None = None, info: dict | None = None,
    ) -> None:
        """Replaces every row whose ``key`` is in ``changed_keys`` by the rows of ``changed``.

        Only the buckets holding a changed key are read and rewritten; the new version
        keeps the folders of all other buckets. ``changed_keys`` has one column named
        ``key``; NULL is a key like any other.
        """
        old_info = self.commit_info(layer, table)
        buckets = self.bucket_count(layer, table, buckets)
        old = {b: list(ps) for b, ps in old_info.get("buckets", {}).items()}
        if old_info.get("parts") and "buckets" not in old_info:
            # A table stored unbucketed is rewritten once, whole, into buckets.
            touched = list(range(buckets))
            reread = list(old_info["parts"])
        else:
            touched = sorted(
                {r[0] for r in changed_keys.select(self.bucket_of(key, buckets)).distinct().collect()}
            )
            reread = [p for b in touched for p in old.get(str(b), [])]
        rows = changed
        if reread:
            keys = changed_keys.select(F.col(key).alias("__key")).distinct()
            previous = self.spark.read.parquet(*reread)
            kept = previous.join(keys, previous[key].eqNullSafe(keys["__key"]), "left_anti")
            rows = kept.unionByName(changed.select(*previous.columns))
        path, written = self._write_buckets(rows, layer, table, key, buckets)
        merged = {b: ps for b, ps in old.items() if int(b) not in touched}
        merged.update(written)
        self._commit_buckets(layer, table, path, merged, dict(info or {}, bucket_key=key, bucket_count=buckets), rows.schema)

    # ---- sliced tables -------------------------------------------------------------
    def replace_slices(
        self, df: DataFrame, layer: str, table: str, slice_of: Column, slices: Iterable[int] | None = None, info: dict | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Replaces whole slices of a table, such as months; all other slices keep their files.

        ``slice_of`` gives each row's slice as a number. ``slices`` lists those that ``df`` replaces; without it
        the table is replaced altogether. Large slices are written by several tasks, small ones share one.
        ``kept`` are further rows for these slices, read from them: they lie together already and are not moved between tasks.
        """
        path = self._write_slices(df, layer, table, slice_of, kept)
        kept = {}
        if slices is not None:
            gone = set(map(str, slices))
            kept = {s: parts for s, parts in self.commit_info(layer, table).get("buckets", {}).items() if s not in gone}
        self._commit_buckets(layer, table, path, kept | self._found_buckets(path), info or {}, df.schema)

    def _write_slices(self, df: DataFrame, layer: str, table: str, slice_of: Column, kept: DataFrame | None = None) -> str:
        path = f"{self.table_dir(layer, table)}/{self._new_version()}"
        rows = df.withColumn(BUCKET, slice_of).hint("rebalance", BUCKET)
        if kept is not None:
            rows = kept.withColumn(BUCKET, slice_of).unionByName(rows)
        rows.write.partitionBy(BUCKET).parquet(path)
        return path

    def append_slices(self, df: DataFrame, layer: str, table: str, slice_of: Column, info: dict | None = None, most: int = 16) -> None:
        """Adds rows to the slices of a table. A slice that has grown to more than ``most`` parts is merged into one part."""
        path = self._write_slices(df, layer, table, slice_of)
        held = dict(self.commit_info(layer, table).get("buckets", {}))
        for name, parts in self._found_buckets(path).items():
            held[name] = held.get(name, []) + parts
        full = {name: parts for name, parts in held.items() if len(parts) > most}
        if full:
            merged = self.spark.read.schema(df.schema).parquet(*(p for parts in full.values() for p in parts))
            held |= self._found_buckets(self._write_slices(merged, layer, table, slice_of))
        self._commit_buckets(layer, table, path, held, info or {}, df.schema)

    def read_slices(self, layer: str, table: str, slices: Iterable[int], schema: T.StructType | str) -> DataFrame:
        """The rows of some slices; other slices are not read."""
        held = self.commit_info(layer, table).get("buckets", {})
        parts = [p for s in slices for p in held.get(str(s), [])]
        return self.spark.read.parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    # ---- catalog -----------------------------------------------------------------
    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def _register(self, layer: str, table: str, parts: list[str], schema: T.StructType | None = None) -> None:
        """Points the catalog's view of a table at ``parts``; without parts it has the columns of ``schema``."""
        if not self.register:
            return
        self.ensure_namespace(layer)
        own = f"{self.table_dir(layer, table)}/"
        inside = [p[len(own) :] for p in parts if p.startswith(own)]
        paths = [p for p in parts if not p.startswith(own)]
        if inside:
            paths.append(own + (inside[0] if len(inside) == 1 else "{" + ",".join(inside) + "}"))
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
        if not rows:
            rows = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in schema)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {rows}")
