"""Tables on plain Parquet with append-only runs and write-then-switch rewrites.

A table is a folder::

    <root>/_versions/                      one Parquet row per committed version
    <root>/table_version=v00001-.../       data, one ``run_id=<id>`` sub-folder per appending run

A version's row holds its schema (so an empty table can be read) and, once single
partitions have been rewritten, the list of partition folders that make it up. Readers use
the highest committed version. Every rewrite goes to a folder of its own and counts only
from the moment its row is added, so a failed write or a stopped job never changes what
readers see. Appends add a ``run_id=<id>`` folder to the current version; re-running the same
id overwrites only that folder, which makes a replayed micro-batch idempotent. Old versions
stay in place for rollback; nothing here deletes data.

This is single-writer by design. Several concurrent writers need a table format
with transactions and MERGE (Delta Lake, Iceberg): see :mod:`trackside.plans.catalog`.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSIONS = "version int, folder string, partitions array<string>, schema string, applied string, committed_at timestamp"
_FOLDER = "table_version"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

RUN = "run_id"


class Table:
    """A Parquet table folder with versioned rewrites and run-keyed appends."""

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by or []

    # -- versions ---------------------------------------------------------
    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_VERSIONS).parquet(f"{self.root}/_versions")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def _latest(self) -> Row | None:
        versions = self._versions()
        return None if versions is None else versions.orderBy(F.col("version").desc()).first()

    def _current(self) -> Row:
        row = self._latest()
        if row is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return row

    def exists(self) -> bool:
        return self._latest() is not None

    def applied(self, step: str) -> bool:
        """Whether a version was committed for this step (see ``replace``)."""
        versions = self._versions()
        return versions is not None and not versions.where(F.col("applied") == step).isEmpty()

    def _new_folder(self) -> tuple[int, str]:
        row = self._latest()
        version = 1 if row is None else row["version"] + 1
        return version, f"{_FOLDER}=v{version:05d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, version: int, folder: str, schema: T.StructType, partitions: list[str] | None = None,
                applied: str | None = None) -> None:
        row = (version, folder, partitions, schema.json(), applied, _dt.datetime.now(_dt.timezone.utc))
        self.spark.createDataFrame([row], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")

    # -- reads ------------------------------------------------------------
    def _scan(self, with_runs: bool) -> DataFrame:
        row = self._current()
        schema = T.StructType.fromJson(json.loads(row["schema"]))
        names = [n for n in schema.names if n != RUN] + [RUN] * with_runs
        if with_runs and RUN not in schema.names:
            schema = schema.add(RUN, "string")
        folders = [row["folder"]] if row["partitions"] is None else row["partitions"]
        if not folders:
            return self.spark.createDataFrame([], schema).select(*names)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*[f"{self.root}/{f}" for f in folders]).select(*names)

    def read(self) -> DataFrame:
        return self._scan(with_runs=False)

    def read_runs(self) -> DataFrame:
        """The current version with its ``run_id`` column."""
        return self._scan(with_runs=True)

    def read_run(self, run_id: str) -> DataFrame:
        """The rows one run appended to the current version."""
        row = self._current()
        schema = T.StructType.fromJson(json.loads(row["schema"]))
        return self.spark.read.schema(schema).parquet(f"{self.root}/{row['folder']}/{RUN}={run_id}")

    # -- writes -----------------------------------------------------------
    def _write(self, df: DataFrame, folder: str, partition_by: list[str]) -> None:
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.root}/{folder}")

    def replace(self, df: DataFrame, partition_by: list[str] | None = None, applied: str | None = None) -> None:
        """Write ``df`` as a new version and switch readers to it once written.

        ``applied`` names the step this version stands for, committed together with it, so that a
        repeated step can be told by :meth:`applied`. Any exception from the write propagates and
        leaves the current version in place.
        """
        version, folder = self._new_folder()
        self._write(df, folder, self.partition_by if partition_by is None else partition_by)
        self._commit(version, folder, df.schema, applied=applied)

    def append(self, df: DataFrame, run_id: str) -> None:
        """Add one run's rows. Re-running the same ``run_id`` replaces just that run's rows."""
        row = self._latest()
        version, folder = self._new_folder() if row is None else (row["version"], row["folder"])
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{folder}/{RUN}={run_id}")
        if row is None:
            self._commit(version, folder, df.schema)

    def _partition_folders(self, folder: str, schema: T.StructType) -> list[str]:
        """The partition folders that hold rows of one written folder."""
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        column = self.partition_by[0]
        name = F.regexp_extract(F.col("_metadata.file_path"), f"/({column}=[^/]*)/[^/]*$", 1)
        return [f"{folder}/{r[0]}" for r in rows.select(name).distinct().collect()]

    def replace_partitions(self, df: DataFrame, values: list, applied: str | None = None) -> None:
        """Make ``df`` the whole content of the partitions with these ``values`` (dates, numbers or null).

        The table has one partition column. Other partitions keep their files, a listed one without
        rows in ``df`` ends up empty, and readers switch to all of it at once. ``applied`` is as in ``replace``.
        """
        row = self._current()
        version, folder = self._new_folder()
        self._write(df, folder, self.partition_by)
        old = row["partitions"]
        if old is None:
            old = self._partition_folders(row["folder"], df.schema)
        gone = {f"{self.partition_by[0]}={_NULL_PARTITION if v is None else v}" for v in values}
        kept = [f for f in old if f.rsplit("/", 1)[1] not in gone]
        self._commit(version, folder, df.schema, kept + self._partition_folders(folder, df.schema), applied)
