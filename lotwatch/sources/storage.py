"""Table storage on plain Parquet: versioned tables, appends and replacements.

State such as the lifecycle and its ledger cannot be updated in place on
Parquet, and overwriting a path that is being read is unsafe. A
:class:`VersionedTable` therefore writes each new version to its own folder and
commits it by writing a marker file last; readers take the newest committed
version, so they see the old or the new table, never a mix. All file work goes
through Hadoop's FileSystem API, so the same code runs on HDFS or object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER_DIR = "_committed"
_RESTORED_DIR = "_restored"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Reads the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh local folder; on a cluster a
    machine-local folder would not survive a lost executor, so the setting is
    required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir")
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder (HDFS or object store) "
                    "for checkpoints and maintained tables"
                )
            root = tempfile.mkdtemp(prefix="lotwatch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared work root."""
    return f"{work_root(spark)}/lotwatch/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once under the shared checkpoint folder and read them back.

    Cuts the lineage, so a lost executor costs a reread instead of a recompute,
    and gives the planner the real size for its choice of joins.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Intermediate tables of one job, each removed once no later step reads it.

    Only folders that this object made are ever removed. A frame that reads a
    removed table can't be computed any more.
    """

    def __init__(self) -> None:
        self._written: dict[str, tuple[SparkSession, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows like :func:`materialize`, under a name that the job uses once."""
        if name in self._written:
            raise ValueError(f"{name} is written already")
        spark, path = df.sparkSession, new_run_folder(df.sparkSession, name)
        self._written[name] = spark, path
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove the named tables, or all that are left."""
        for name in names or tuple(self._written):
            fs = _Fs(*self._written.pop(name))
            fs.remove(fs.path)


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.jvm = jvm
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(conf)

    def child(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.path, name)

    def exists(self, p=None) -> bool:
        return bool(self.fs.exists(p if p is not None else self.path))

    def list_names(self, p) -> list[str]:
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def touch(self, p) -> None:
        self.fs.create(p, True).close()

    def remove(self, p) -> None:
        self.fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark, path).exists()


class VersionedTable:
    """A table whose versions live in ``v=N`` folders, committed by a marker.

    One version may hold several parts (for example a lifecycle and its
    ledger), committed together by the single marker.

    With ``keep``, only so many newest versions stay, which gives readers of an
    older one until then to finish. An object only removes versions that it wrote
    itself; those of earlier runs are listed by :meth:`expired_versions`.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._fs = _Fs(spark, self.root)
        self._written: set[int] = set()

    def committed_versions(self) -> list[int]:
        names = self._fs.list_names(self._fs.child(_MARKER_DIR))
        return sorted(int(n) for n in names if n.isdigit())

    def latest_version(self) -> int | None:
        """The version that readers get: the newest, unless an older one was restored since."""
        versions = self.committed_versions()
        if not versions:
            return None
        restored = sorted(n for n in self._fs.list_names(self._fs.child(_RESTORED_DIR)) if n.startswith(f"{versions[-1]:08d}-"))
        return int(restored[-1].rsplit("-", 1)[1]) if restored else versions[-1]

    def restore(self, version: int) -> None:
        """Make an older committed version the current one, until the next is committed."""
        versions = self.committed_versions()
        if version not in versions:
            raise ValueError(f"version {version} of {self.root} is not there; committed are {versions}")
        done = len(self._fs.list_names(self._fs.child(_RESTORED_DIR)))
        self._fs.touch(self._fs.child(f"{_RESTORED_DIR}/{versions[-1]:08d}-{done:08d}-{version:08d}"))

    def expired_versions(self) -> list[int]:
        """Committed versions beyond the ``keep`` newest; never the current one."""
        old = self.committed_versions()[: -self.keep] if self.keep else []
        current = self.latest_version()
        return [v for v in old if v != current]

    def _remove_expired(self) -> None:
        for version in self.expired_versions():
            if version in self._written:
                # Without its marker no reader finds the version any more.
                self._fs.remove(self._fs.child(f"{_MARKER_DIR}/{version:08d}"))
                self._fs.remove(self._fs.child(f"v={version:08d}"))
                self._written.discard(version)

    def _next_version(self) -> int:
        used = [
            int(n[2:])
            for n in self._fs.list_names(self._fs.path)
            if n.startswith("v=") and n[2:].isdigit()
        ]
        return max(used + self.committed_versions() + [0]) + 1

    def part_path(self, version: int, part: str) -> str:
        return f"{self.root}/v={version:08d}/{part}"

    def read(self, part: str = "data", schema: T.StructType | None = None) -> DataFrame | None:
        """The part of the newest committed version, or None before the first."""
        version = self.latest_version()
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.part_path(version, part))

    def stage(self, parts: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> int:
        """Write all parts into a new, not yet visible version."""
        version = self._next_version()
        self._written.add(version)
        partition_by = partition_by or {}
        for part, df in parts.items():
            writer = df.write.mode("errorifexists")
            if partition_by.get(part):
                writer = writer.partitionBy(*partition_by[part])
            writer.parquet(self.part_path(version, part))
        return version

    def read_staged(self, version: int, part: str = "data") -> DataFrame:
        return self.spark.read.parquet(self.part_path(version, part))

    def last_staged(self, part: str = "data") -> DataFrame:
        """The part of the newest version, visible to readers or not."""
        return self.read_staged(self._next_version() - 1, part)

    def promote(self, version: int) -> None:
        """Make a staged version the current one by writing its marker, then drop expired ones."""
        self._fs.touch(self._fs.child(f"{_MARKER_DIR}/{version:08d}"))
        self._remove_expired()

    def commit(self, parts: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> int:
        """Write all parts into a new version, then publish it with one marker."""
        version = self.stage(parts, partition_by)
        self.promote(version)
        return version


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Append rows to a Parquet table, creating it on first use.

    Empty input writes nothing (not even an empty table), so the caller can
    append unconditionally. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True
