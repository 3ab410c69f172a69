"""Find co-located pairs without a self-join at every timestamp.

Sightings are first packed into one bitmask per member, location and five-minute block, so that a
single ``AND`` compares two members over the whole block. Skewed blocks are salted into stripes,
which are compared in separate tasks. Results are exact: nothing is capped or sampled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import MICROS_PER_S, floor_div, period_number
from earshot.operators.partitioning import striped_join

SLOT_S = 10
BLOCK_SLOTS = 30

_SLOT_MICROS = SLOT_S * MICROS_PER_S


def with_slot_bit(
    sightings: DataFrame, time_col: Column | str, lead_in: int = 0
) -> DataFrame:
    """Encode each timestamp as a ``block``, a slot ``bit`` and a ``phase`` (offset in the slot).

    The lowest ``lead_in`` bits of a block overlap the last slots of the previous block, so
    sightings in those slots appear in two rows.
    """
    slot = period_number(time_col, SLOT_S)
    block = floor_div(slot, BLOCK_SLOTS)
    if lead_in:
        block = F.explode_outer(
            F.sequence(block, floor_div(slot + lead_in, BLOCK_SLOTS))
        )
    bit_index = (slot - F.col("block") * BLOCK_SLOTS + lead_in).cast("int")
    return sightings.withColumn("block", block).withColumns(
        {
            "phase": F.pmod(F.unix_micros(time_col), F.lit(_SLOT_MICROS)),
            "bit": F.call_function("shiftleft", F.lit(1).cast("long"), bit_index),
        }
    )


def build_slot_masks(
    sightings: DataFrame, keys: Sequence[str], time_col: Column | str
) -> DataFrame:
    """Build a ``mask`` of the slots with a sighting, per ``keys``, ``block`` and ``phase``."""
    slotted = with_slot_bit(sightings, time_col)
    return slotted.groupBy("block", "phase", *keys).agg(F.bit_or("bit").alias("mask"))


def first_time(mask: Column, phase: Column, lead_in: int = 0) -> Column:
    """Return the timestamp of the lowest set bit in this row's ``block``; null if none is set."""
    bit_index = F.bit_count(F.bitwise_not(mask).bitwiseAND(mask - 1))
    return F.when(mask != 0, _slot_to_timestamp(bit_index - lead_in, phase))


def last_time(mask: Column, phase: Column) -> Column:
    """Return the timestamp of the highest set bit in this row's ``block``; null if none is set."""
    # Add 0.5 so that floating-point error cannot round log2 of an exact power of two down.
    return F.when(mask != 0, _slot_to_timestamp(F.floor(F.log2(mask + 0.5)), phase))


def _slot_to_timestamp(slot_offset: Column, phase: Column) -> Column:
    return F.timestamp_micros(
        (F.col("block") * BLOCK_SLOTS + slot_offset) * _SLOT_MICROS + phase
    )


def find_matching_pairs(
    df: DataFrame,
    skewed_keys: DataFrame,
    member_col: str,
    condition: Column,
    settled: Column | bool = False,
) -> DataFrame:
    """Self-join each group and return the pairs that meet ``condition``, as structs ``a``, ``b``.

    ``skewed_keys`` comes from ``find_skewed_keys`` and defines the join keys. The condition is
    evaluated inside the join, so pairs that fail it are never materialized. Two ``settled`` rows
    are never compared. A settled row is always ``b``; otherwise ``a`` has the smaller
    ``member_col``.
    """
    join_keys = skewed_keys.drop("stripes").columns
    row_struct = F.struct(*df.drop(*join_keys).columns, F.lit(settled).alias("settled"))
    left, right = (df.select(*join_keys, row_struct.alias(side)) for side in "ab")
    joined = striped_join(
        left.filter(~F.col("a.settled")), right, skewed_keys, F.col("a")[member_col]
    )
    is_ordered = F.col("b.settled") | (F.col("a")[member_col] < F.col("b")[member_col])
    return joined.filter(condition & is_ordered)
