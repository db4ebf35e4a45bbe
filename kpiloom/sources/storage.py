"""Where jobs keep their own tables: the shared folder the session names in ``spark.checkpoint.dir``.

Tables written by micro-batch jobs are *versioned by batch id*: batch ``n``
writes ``<table>/v=<n>`` with overwrite, so replaying a batch after a failure
rewrites the same folder with the same content. A version counts only once
Spark's job commit has written its ``_SUCCESS`` marker, so a half-written folder
from a lost executor or driver is never read. Listing goes through the Hadoop
file system API, so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state and outputs, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared work root when the context has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/kpiloom/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/kpiloom/{job}/run-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def modification_time(spark: SparkSession, path: str) -> int:
    """Latest modification time (ms) of ``path`` or of the files directly inside it; -1 if missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return -1
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return int(status.getModificationTime())
    return max([int(status.getModificationTime())] + [int(s.getModificationTime()) for s in fs.listStatus(p)])


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of the ``column=value`` sub-folders of ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return [
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    ]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def stream_parquet(spark: SparkSession, path: str, schema, options: dict | None = None):
    """A streaming reader over a Parquet table that is either a folder of files or a single file.

    The file stream source watches folders; a single-file table is watched through
    its parent folder with a file-name filter, so new files of other tables there
    are ignored.
    """
    # Files may be delivered in any order and at any age; without this, old ones are skipped after the first batch.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


class VersionedTable:
    """A table kept as one folder per committed batch version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:012d}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        """Greatest committed version (strictly below ``before`` when given)."""
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def read_latest(self, schema, before: int | None = None) -> DataFrame:
        """The latest committed version, or an empty table with ``schema``."""
        v = self.latest(before)
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.read(v)

    def read_all(self, schema, upto: int | None = None) -> DataFrame:
        """Union of every committed version (for append-style logs), up to ``upto`` inclusive."""
        vs = [v for v in self.versions() if upto is None or v <= upto]
        if not vs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(v) for v in vs])

    def write(self, df: DataFrame, version: int) -> None:
        """Write (or rewrite, on replay) version ``version``."""
        df.write.mode("overwrite").parquet(self.path(version))

    def read_partitions(self, schema, column: str, values: list[str], upto: int | None = None) -> DataFrame:
        """Rows of the ``column=value`` folders of every committed version up to ``upto``,
        for versions written with ``partitionBy(column)``; only those folders are read."""
        fs, _ = _fs(self.spark, self.root)
        paths = []
        for v in self.versions():
            if upto is not None and v > upto:
                continue
            for value in values:
                path = f"{self.path(v)}/{column}={value}"
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(path)):
                    paths.append(path)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class PartitionedVersionedTable:
    """A versioned table whose versions rewrite only the partitions a batch touches.

    Version ``n`` writes the new contents of its touched partitions under
    ``<root>/v=<n>/`` and then commits a small manifest ``<root>/_manifests/v=<n>.json``
    mapping every partition to the folder holding its current contents (touched
    ones to the new folders, the others inherited from the previous version).
    The manifest is the commit point: a crash before it leaves the previous
    version intact, and a replay rewrites the same folders. Old folders are left
    for readers of older versions.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{VERSION_PREFIX}{version:012d}.json"

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, f"{self.root}/_manifests")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith(VERSION_PREFIX) and name.endswith(".json"):
                out.append(int(name[len(VERSION_PREFIX):-len(".json")]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def manifest(self, version: int | None) -> dict[str, str]:
        if version is None:
            return {}
        import json

        return json.loads(_read_text(self.spark, self._manifest_path(version)))

    def read(self, version: int | None, partitions: list[str] | None = None) -> DataFrame:
        """Rows of ``version`` (all partitions, or only ``partitions``); empty if there is none."""
        entries = self.manifest(version)
        paths = [path for part, path in sorted(entries.items()) if partitions is None or part in set(partitions)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_latest(self, before: int | None = None, partitions: list[str] | None = None) -> DataFrame:
        return self.read(self.latest(before), partitions)

    def commit(self, version: int, df: DataFrame, partition: str, touched: list[str]) -> None:
        """Write ``df`` (which holds the full new contents of the ``touched`` partitions) as ``version``."""
        import json

        folder = f"{self.root}/{VERSION_PREFIX}{version:012d}"
        df.write.mode("overwrite").partitionBy(partition).parquet(folder)
        entries = dict(self.manifest(self.latest(before=version)))
        for part in touched:
            path = f"{folder}/{partition}={part}"
            if exists(self.spark, path):
                entries[part] = path
            else:
                entries.pop(part, None)
        _write_text(self.spark, self._manifest_path(version), json.dumps(entries, sort_keys=True))
