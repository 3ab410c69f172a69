"""Versioned Parquet tables that support reads during writes.

Plain Parquet has no ``MERGE``, and overwriting in place exposes partial writes to readers. Each
write therefore goes to a new directory, and a small version file then lists the current
directories. A table with a ``MergeSpec`` stores deltas, which are merged on read.
"""

import json
import math
import threading
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.times import HOUR_S
from earshot.sources.locations import Location
from earshot.sources.tables import create_empty_df

NO_CUTOFF = -(2**63)
_UNPARTITIONED_KEY = ""
_MAX_FOLDERS = 16
_EMPTY_VERSION = {
    "number": 0,
    "commit": None,
    "merge": None,
    "cutoff": NO_CUTOFF,
    "partitions": {},
}


@dataclass(frozen=True)
class MergeSpec:
    """Defines how appended rows with the same key are merged into one row.

    Attributes:
        aggregates: Maps each value column to a SQL aggregate function, such as ``sum``. The
            remaining columns form the key.
        keep: SQL predicate that merged rows must satisfy. It may reference the table's ``cutoff``.
        shown: SQL expressions selected by ``read_versioned``.
    """

    aggregates: Mapping[str, str]
    keep: str = "true"
    shown: Sequence[str] = ("*",)


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of any versioned table, such as the store or a live table."""
    version = _read_latest_version(Location(spark, path) / "versions")
    if not version["number"]:
        raise FileNotFoundError(f"no version of a table has been written to {path}")
    merge_spec = version["merge"] and MergeSpec(**version["merge"])
    df = VersionedTable(spark, path, version["schema"], merge=merge_spec).read()
    return df.selectExpr(*merge_spec.shown) if merge_spec else df


def _read_latest_version(versions_dir: Location) -> dict:
    file_names = versions_dir.names()
    return _EMPTY_VERSION | (
        json.loads((versions_dir / file_names[-1]).read_text()) if file_names else {}
    )


class VersionedTable:
    """A table that supports a single writer and any number of concurrent readers.

    Args:
        spark: Spark session used for reads.
        path: Table directory, created on the first write.
        schema: DDL schema, including the ``partition_by`` column.
        partition_by: Partition column, holding integers, dates or simple strings. Partitions whose
            value starts with an underscore are internal to the writer and read only on request.
        merge: How to merge appended rows with the same key, or None to disable merging.
        keep_s: Retention period for superseded versions. After it, a run deletes the versions it
            wrote itself; versions written by earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        merge: MergeSpec | None = None,
        keep_s: float = HOUR_S,
    ) -> None:
        self._spark = spark
        self._data = Location(spark, path) / "data"
        self._versions = Location(spark, path) / "versions"
        self._schema = StructType.fromDDL(schema)
        self._ddl = self._schema.toDDL()
        self._partition_by = partition_by
        self._merge = merge
        self._keep_s = keep_s
        self._writing = threading.Lock()
        # Maps each path written by this instance to the time it was superseded (inf until then).
        self._own_paths: dict[str, float] = {}

    def version(self) -> int:
        """Return the current version number, or 0 if the table was never written."""
        return self._current()["number"]

    def last_commit(self) -> str | None:
        """Return the latest commit ID, or None if the table was never written."""
        return self._current()["commit"]

    def partitions(self) -> dict[str, list[str]]:
        """Return the current directories, keyed by partition value as a string."""
        return self._current()["partitions"]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partition values."""
        version = self._current()
        if partitions is None:
            partitions = (
                key for key in version["partitions"] if not key.startswith("_")
            )
        partition_dirs = [
            version["partitions"].get(key, []) for key in set(map(str, partitions))
        ]
        df = self._scan([name for dir_names in partition_dirs for name in dir_names])
        if any(len(dir_names) > 1 for dir_names in partition_dirs):
            df = self._merged(df)
        return self._kept(df, version["cutoff"])

    def replace(
        self, df: DataFrame, commit: str, emptied: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear those in ``emptied``.

        An unpartitioned table is overwritten entirely. With a merge spec, keys must be unique.
        Retrying the last commit is a no-op.
        """
        with self._writing:
            base_version = self._current()
            if base_version["commit"] != commit:
                new_partitions = self._write(df.select(self._schema.names))
                self._publish(
                    base_version,
                    commit=commit,
                    partitions=_exclude_partitions(base_version, emptied)
                    | new_partitions,
                )

    def append(
        self,
        df: DataFrame,
        commit: str,
        emptied: Iterable[object] = (),
        cutoff: int = NO_CUTOFF,
    ) -> None:
        """Clear the ``emptied`` partitions and append ``df``. Retrying the last commit is a no-op.

        Partitions fragmented by many appends have their small directories compacted in the same
        write. The table's ``cutoff`` is the maximum of all values passed so far.
        """
        with self._writing:
            base_version = self._current()
            if base_version["commit"] == commit:
                return
            partitions, cutoff, dirs_to_compact = (
                _exclude_partitions(base_version, emptied),
                max(cutoff, base_version["cutoff"]),
                [],
            )
            for key, dir_names in partitions.items():
                compact_from = self._first_small(dir_names)
                partitions[key], dirs_to_compact = (
                    dir_names[:compact_from],
                    dirs_to_compact + dir_names[compact_from:],
                )
            df = self._merged(
                df.select(self._schema.names).union(self._scan(dirs_to_compact))
            )
            for key, dir_names in self._write(self._kept(df, cutoff)).items():
                partitions[key] = partitions.get(key, []) + dir_names
            partitions = {
                key: dir_names for key, dir_names in partitions.items() if dir_names
            }
            self._publish(
                base_version, commit=commit, partitions=partitions, cutoff=cutoff
            )

    def raise_cutoff(self, cutoff: int) -> None:
        """Advance the cutoff without writing any data."""
        with self._writing:
            base_version = self._current()
            if cutoff > base_version["cutoff"]:
                self._publish(base_version, cutoff=cutoff)

    def _current(self) -> dict:
        version = _read_latest_version(self._versions)
        if version.get("schema", self._ddl) != self._ddl:
            raise ValueError(
                f"{self._data.path} holds another kind of table: {version['schema']}"
            )
        return version

    def _first_small(self, dir_names: list[str]) -> int:
        """Return the index of the first directory to compact, or ``len(dir_names)`` if none.

        A directory is compacted only with at least as much newer data, which limits write
        amplification.
        """
        if len(dir_names) < _MAX_FOLDERS:
            return len(dir_names)
        sizes = [(self._data / name).size() for name in dir_names]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        return next(candidates, len(dir_names))

    def _scan(self, dir_names: list[str]) -> DataFrame:
        if not dir_names:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._data.path
        )
        df = reader.parquet(*(f"{self._data.path}/{name}" for name in dir_names))
        return df.select(self._schema.names)

    def _merged(self, df: DataFrame) -> DataFrame:
        if self._merge is None:
            return df
        agg_funcs = self._merge.aggregates
        agg_exprs = (
            F.call_function(func, F.col(name)).alias(name)
            for name, func in agg_funcs.items()
        )
        key_cols = [name for name in self._schema.names if name not in agg_funcs]
        return df.groupBy(*key_cols).agg(*agg_exprs).select(self._schema.names)

    def _kept(self, df: DataFrame, cutoff: int) -> DataFrame:
        if self._merge is None:
            return df
        return (
            df.withColumn("cutoff", F.lit(cutoff))
            .filter(self._merge.keep)
            .drop("cutoff")
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        dir_name = f"write=w{uuid.uuid4().hex}"
        output_dir = self._data / dir_name
        self._own_paths[output_dir.path] = math.inf
        if self._partition_by is None:
            df.write.parquet(output_dir.path)
            return {_UNPARTITIONED_KEY: [dir_name]}
        rebalanced_df = df.hint("rebalance", self._partition_by)
        rebalanced_df.write.partitionBy(self._partition_by).parquet(output_dir.path)
        return {
            subdir.partition("=")[2]: [f"{dir_name}/{subdir}"]
            for subdir in output_dir.names()
        }

    def _publish(self, base_version: dict, **changes: object) -> None:
        metadata = {"schema": self._ddl, "merge": self._merge and asdict(self._merge)}
        version = (
            base_version | changes | metadata | {"number": base_version["number"] + 1}
        )
        file_name = f"{version['number']:012d}.json"
        self._versions.publish_text(file_name, json.dumps(version))
        self._retire_own_versions(file_name, version["partitions"])

    def _retire_own_versions(
        self, file_name: str, partitions: dict[str, list[str]]
    ) -> None:
        version_file = f"{self._versions.path}/{file_name}"
        now = time.monotonic()
        self._own_paths[version_file] = math.inf
        write_dirs = {
            name.partition("/")[0]
            for dir_names in partitions.values()
            for name in dir_names
        }
        active_paths = {
            version_file,
            *(f"{self._data.path}/{write_dir}" for write_dir in write_dirs),
        }
        for path in self._own_paths.keys() - active_paths:
            self._own_paths[path] = min(self._own_paths[path], now)
            if self._own_paths[path] + self._keep_s <= now:
                Location(self._spark, path).discard()
                del self._own_paths[path]


def _exclude_partitions(
    version: dict, emptied: Iterable[object]
) -> dict[str, list[str]]:
    excluded_keys = set(map(str, emptied))
    return {
        key: dir_names
        for key, dir_names in version["partitions"].items()
        if key not in excluded_keys
    }
