"""Replay an archived table through a streaming job in its original arrival order."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.locations import Location, new_run_dir
from earshot.sources.tables import stream_files
from earshot.streaming.job import StreamJob

# Approximate maximum rows per core in a micro-batch, which also bounds the job's state.
_ROWS_PER_CORE = 500_000
_MIN_FILE_ROWS = 10_000


class Replay:
    """Exposes an archive as a stream, with a new working directory for the consuming job's tables.

    Args:
        archive: Rows to stream, unmodified.
        arrival_col: Numeric or timestamp column to order by. Rows where it is null are skipped.
    """

    def __init__(self, archive: DataFrame, arrival_col: str) -> None:
        spark = archive.sparkSession
        self._rows = archive.dropna(subset=arrival_col).withColumn(
            "at", F.col(arrival_col).cast("double")
        )
        self._folder = Location(spark, new_run_dir(spark, "replay"))
        self._inbox = self._folder / "inbox"
        self._inbox.make_folder()
        self.stream = stream_files(spark, self._inbox.path, archive.schema.toDDL())

    def paths(self, *names: str) -> dict[str, str]:
        """Return paths under the replay's working directory, as keyword arguments for a job."""
        return {name: (self._folder / name).path for name in names}

    def feed(
        self, job: StreamJob, min_batches: int = 2, close_windows: bool = True
    ) -> None:
        """Feed the archive to ``job`` in micro-batches of similar, bounded size.

        The job stops after each batch and resumes from its checkpoint for the next. With
        ``close_windows``, the last batch drains the job so that no window stays open.
        """
        n_cores = job.spark.sparkContext.defaultParallelism
        batch_dirs = self._cut_into_parts(min_batches, n_cores)
        for batch_number, batch_dir in enumerate(batch_dirs, 1):
            batch_dir.publish_as(self._inbox / str(batch_number))
            if close_windows and batch_number == len(batch_dirs):
                job.close_windows()
            job.catch_up()

    def _cut_into_parts(self, min_batches: int, n_cores: int) -> list[Location]:
        n_rows = self._rows.count()
        n_batches = max(min_batches, math.ceil(n_rows / n_cores / _ROWS_PER_CORE))
        quantiles = [i / n_batches for i in range(1, n_batches + 1)]
        upper_bounds = self._rows.agg(
            F.percentile_approx("at", quantiles, 50 * n_batches)
        ).first()[0]
        if upper_bounds is None:
            return []
        splits = [
            -math.inf,
            *sorted({math.nextafter(bound, math.inf) for bound in upper_bounds}),
            math.inf,
        ]
        bucketed_df = Bucketizer(
            splits=splits, inputCol="at", outputCol="part"
        ).transform(self._rows)
        # Write several files per batch so all cores can read in parallel, like broker partitions.
        rows_per_file = max(_MIN_FILE_ROWS, math.ceil(n_rows / n_batches / n_cores))
        staging_dir = self._folder / "waiting"
        writer = bucketed_df.drop("at").write.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy("part").parquet(staging_dir.path)
        batch_dirs = (
            staging_dir / f"part={float(bucket)}" for bucket in range(len(splits) - 1)
        )
        return [batch_dir for batch_dir in batch_dirs if batch_dir.exists()]
