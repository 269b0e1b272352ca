"""Stored stages: tables replaced whole, and names that SQL can read.

A :class:`Workspace` is a folder on the cluster's shared file system (by
default a fresh folder under the session's checkpoint directory). Writing a
stage there cuts its lineage, so a lost executor re-reads the stored stage
instead of recomputing every upstream step, and later jobs (a new threshold,
a new k) reuse the stored embeddings and candidates instead of recomputing
them.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting. Only a single-machine session
    (``local`` master), whose local disk is the whole cluster's storage, gets
    a fresh folder of its own when neither is set; on a real cluster a job
    that must store a stage fails loudly instead.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory and sc.master.startswith("local"):
        directory = tempfile.mkdtemp(prefix="matchwright-")
        sc.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "no shared folder for stored stages: set spark.checkpoint.dir "
            "or pass a Workspace root"
        )
    return directory


class Workspace:
    """Folder of stored stages, each a table replaced whole on write.

    A table's folder holds one folder per version. A new version is written out of
    sight and then given its place by a single rename, so a reader finds the last
    whole version whenever a write stops. A replaced version is removed only if this
    workspace wrote it; others stay until the folder's owner removes them. One writer
    at a time may replace a table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.fmt = fmt
        if root is None:
            root = f"{checkpoint_root(spark).rstrip('/')}/matchwright-{uuid.uuid4().hex[:12]}"
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """The whole versions of a table, oldest first."""
        fs, path = file_system(self.spark, self.folder(name))
        if not fs.exists(path):
            return []
        return sorted(v for entry in fs.listStatus(path) if (v := entry.getPath().getName()).startswith("version="))

    def path(self, name: str) -> str:
        """Where the files of the table's current version lie."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"no stored table {self.folder(name)}")
        return f"{self.folder(name)}/{versions[-1]}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Create or wholly replace the stage ``name`` and return it read back.

        The returned DataFrame reads the stored files, so its plan no longer
        depends on the stage's inputs. A stop at any moment leaves the table as it
        was or as it should be.
        """
        mark = uuid.uuid4().hex[:12]
        hidden = f"{self.folder(name)}/_{mark}"
        df.write.format(self.fmt).save(hidden)
        before = self.versions(name)
        number = int(before[-1].removeprefix("version=").split("-")[0]) + 1 if before else 0
        version = f"version={number:09d}-{mark}"
        fs, source = file_system(self.spark, hidden)
        if not fs.rename(source, file_system(self.spark, f"{self.folder(name)}/{version}")[1]):
            raise OSError(f"could not put {hidden} in place")
        if before and self._written.get(name) == before[-1]:
            fs.delete(file_system(self.spark, f"{self.folder(name)}/{before[-1]}")[1], True)
        self._written[name] = version
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether the stage has been written to the end."""
        return bool(self.versions(name))

    def current_sql(self, name: str) -> str:
        """SQL for the table's current version, whichever that is when a query runs."""
        table = f"{self.fmt}.`{self.folder(name)}`"
        return f"(SELECT * FROM {table} WHERE version = (SELECT max(version) FROM {table}))"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def folder_version(spark: SparkSession, folder: str) -> str:
    """A short name that changes when any table in the folder is replaced, added or removed."""
    fs, path = file_system(spark, folder)
    tables = []
    for entry in fs.listStatus(path):
        size = fs.getContentSummary(entry.getPath())
        tables.append((entry.getPath().getName(), entry.getModificationTime(), size.getLength(), size.getFileCount()))
    return hashlib.sha256(repr(sorted(tables)).encode()).hexdigest()[:16]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a stage so that SQL (``spark.sql`` or ``spark.table``) can read it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
