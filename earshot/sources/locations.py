"""Hadoop FileSystem path helpers and the shared directory for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temp_locations: ContextVar[list[Location]] = ContextVar("short_lived")


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers and writers."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since one Py4J round trip per name is slow for large listings.
        jvm = self._spark._jvm
        statuses = self._files.listStatus(self._handle)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        qualified_dir = self._files.makeQualified(self._handle).toString()
        names = f",{listing[1:-1]}".split(f",{qualified_dir.removesuffix('/')}/")[1:]
        if len(names) != len(paths):
            names = [path.getName() for path in paths]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file in this directory if it does not already exist."""
        self._files.createNewFile((self / name)._handle)

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        staging_file = self.draft()
        stream = self._files.create(staging_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.publish_as(self / name)

    def draft(self) -> Location:
        """Return a unique staging path in this directory, hidden from the directory's readers."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise FileExistsError(
                f"cannot publish {target.path}: is another job writing it?"
            )

    def discard(self) -> None:
        """Recursively delete this path. Use only on paths the caller wrote earlier in this run."""
        self._files.delete(self._handle, True)


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's output tables."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss.

    Unlike a checkpoint, a Parquet table supports downstream column pruning and gives the optimizer
    the actual size instead of an estimate that grows with every loop iteration.
    """
    path = new_run_dir(rows.sparkSession, "stage")
    rows.write.parquet(path)
    _temp_locations.get([]).append(Location(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so streaming jobs do not accumulate it."""
    temp_dirs: list[Location] = []
    token = _temp_locations.set(temp_dirs)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()
