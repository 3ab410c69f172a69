"""Time-ordered window functions that avoid processing a key's entire history in one task.

Each key's rows are partitioned into hourly slices, which are processed in parallel. Only a few
overlapping rows or one aggregate per slice cross slice boundaries. The results equal those of a
plain window over the whole key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import HOUR_S, period_number, add_seconds
from earshot.operators.partitioning import repartition_by_keys

SLICE_S = HOUR_S


def slice_index(time_col: Column | str) -> Column:
    """Return the index of the time slice that contains ``time_col``."""
    return period_number(time_col, SLICE_S)


def with_adjacent(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    gap_s: int,
    **offsets: int,
) -> DataFrame:
    """Add each row's lag or lead rows, as structs of ``time_col`` and ``value_cols``.

    ``offsets`` name the new columns, as in ``previous=-1, following=1``. A column is null if any
    gap between consecutive rows up to that offset is ``gap_s`` or more. Timestamps must be unique
    within a key.

    The result also has a ``slice`` column and is partitioned by it and ``keys``, so downstream
    operations on those columns need no shuffle.
    """
    max_lag = max(0, -min(offsets.values()))
    max_lead = max(0, max(offsets.values()))
    target_slices = F.sequence(
        slice_index(add_seconds(time_col, -max_lead * gap_s)),
        slice_index(add_seconds(time_col, max_lag * gap_s)),
    )
    slice_window = Window.partitionBy("slice", *keys).orderBy(time_col)

    def shift(column: str, offset: int) -> Column:
        if offset == 0:
            return F.col(column)
        return (F.lead(column, offset) if offset > 0 else F.lag(column, -offset)).over(
            slice_window
        )

    def get_adjacent_row(offset: int) -> Column:
        is_contiguous = F.lit(True)
        for step in range(min(offset, 0), max(offset, 0)):
            is_contiguous &= shift(time_col, step + 1) < add_seconds(
                shift(time_col, step), gap_s
            )
        fields = [
            shift(column, offset).alias(column) for column in (time_col, *value_cols)
        ]
        return F.when(is_contiguous, F.struct(*fields))

    return (
        repartition_by_keys(
            df.withColumn("slice", F.explode_outer(target_slices)), "slice", *keys
        )
        .withColumns(
            {name: get_adjacent_row(offset) for name, offset in offsets.items()}
        )
        .filter(F.col("slice") == slice_index(time_col))
    )


def with_preceding(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, **offsets: int
) -> DataFrame:
    """Add lagged ``value`` columns, with no limit on the time gap between rows.

    ``offsets`` name the new columns, as in ``previous=1, before_previous=2``. A column is null
    if the key has too few earlier rows. Timestamps must be unique within a key. Input that still
    has the ``slice`` column from ``with_adjacent`` avoids a shuffle.
    """
    max_lag = max(offsets.values())
    slice_window = Window.partitionBy("slice", *keys).orderBy(time_col)
    sliced = (
        df if "slice" in df.columns else df.withColumn("slice", slice_index(time_col))
    )
    lagged = sliced.withColumns(
        {
            "_opens": F.row_number().over(slice_window) <= max_lag,
            "_closes": F.lead(time_col, max_lag).over(slice_window).isNull(),
            **{
                name: F.lag(value, offset).over(slice_window)
                for name, offset in offsets.items()
            },
        }
    )
    # Only the few boundary rows of each slice are collected into one window partition per key.
    interior_slice = F.when(~(F.col("_opens") | F.col("_closes")), F.col("slice"))
    boundary_window = Window.partitionBy(interior_slice, *keys).orderBy(time_col)
    corrected_lags = {
        name: F.when(
            F.col("_opens"), F.lag(value, offset).over(boundary_window)
        ).otherwise(F.col(name))
        for name, offset in offsets.items()
    }
    return lagged.withColumns(corrected_lags).drop("slice", "_opens", "_closes")


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
    look_ahead: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the maximum non-null ``value`` at or before each row's timestamp.

    If ``value`` is a struct that starts with the timestamp, this forward-fills the latest known
    value. With ``look_ahead``, the maximum is taken over later rows instead, and timestamps must
    be unique. ``keys`` must not be null. ``df`` is read twice, so it should be cheap to compute or
    materialized. The partition count is estimated from its input files, or from those of ``like``.
    """
    sort_order = F.desc if look_ahead else F.asc
    sliced = repartition_by_keys(
        df.withColumn("slice", slice_index(time_col)), "slice", *keys, like=like
    )
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_maxima = sliced.groupBy("slice", *keys).agg(F.max(value).alias("_carried"))
    slice_maxima = repartition_by_keys(slice_maxima, *keys, like=like)
    preceding_maxima = slice_maxima.withColumn(
        "_carried", F.max("_carried").over(preceding_slices_window)
    )
    slice_window = Window.partitionBy("slice", *keys).orderBy(sort_order(time_col))
    if look_ahead:
        slice_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(preceding_maxima, ["slice", *keys], "left")
        .withColumn(
            output_col, F.greatest(F.max(value).over(slice_window), F.col("_carried"))
        )
        .drop("slice", "_carried")
    )
