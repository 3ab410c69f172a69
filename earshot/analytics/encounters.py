"""Detect beacons that passed the same sniffer within a short time of each other."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import HOUR_S, MICROS_PER_S, period_start
from earshot.operators import pairs
from earshot.operators.partitioning import STRIPE_ROWS, find_skewed_keys
from earshot.sources.locations import materialize


def encounters(
    fixes: DataFrame,
    within_s: int = 30,
    is_new: Column | None = None,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Count pairs of fixes at most ``within_s`` apart, per beacon pair, sniffer and UTC hour.

    Each such pair is one match, timestamped at the later fix. Matches are counted by intersecting
    shifted bitmasks and are never expanded into rows. If ``is_new`` is given, only matches that
    include a new fix are counted.
    """
    max_lag_slots = math.ceil(within_s / pairs.SLOT_S)
    if not 0 <= max_lag_slots <= pairs.BLOCK_SLOTS:
        raise ValueError(
            f"within_s must be from 0 to {pairs.BLOCK_SLOTS * pairs.SLOT_S}"
        )
    is_old = F.lit(False) if is_new is None else ~is_new
    stays = materialize(
        pairs.with_slot_bit(fixes, "datetime", lead_in=max_lag_slots)
        .groupBy("block", "phase", "sniffer_addr", "adv_addr")
        .agg(
            F.bit_or("bit").alias("mask"),
            F.bit_or(F.when(is_old, F.col("bit")).otherwise(0)).alias("old"),
        )
    )

    def build_match_masks(later: str, earlier: str, mask_col: str) -> list[Column]:
        """Return one bitmask per slot lag of the ``later`` fixes that follow an ``earlier`` fix."""
        in_block_mask = F.col(later)[mask_col].bitwiseAND(F.lit(-(1 << max_lag_slots)))
        phase_offset = F.col(later)["phase"] - F.col(earlier)["phase"]
        # Count simultaneous fixes on side ``a`` only, to avoid double counting.
        min_lag_micros = 0 if later == "a" else 1
        return [
            F.when(
                (phase_offset + lag_slots * pairs.SLOT_S * MICROS_PER_S).between(
                    min_lag_micros, within_s * MICROS_PER_S
                ),
                in_block_mask.bitwiseAND(
                    F.shiftleft(F.col(earlier)[mask_col], lag_slots)
                ),
            ).otherwise(0)
            for lag_slots in range(max_lag_slots + 1)
        ]

    def count_matches(mask_col: str) -> Column:
        return reduce(
            add,
            map(
                F.bit_count,
                build_match_masks("a", "b", mask_col)
                + build_match_masks("b", "a", mask_col),
            ),
        )

    def first_match_time(later: str, earlier: str) -> Column:
        match_mask = reduce(
            lambda acc, mask: acc.bitwiseOR(mask),
            build_match_masks(later, earlier, "mask"),
        )
        return pairs.first_time(
            match_mask, F.col(later)["phase"], lead_in=max_lag_slots
        )

    hot_keys = find_skewed_keys(stays, ["block", "sniffer_addr"], stripe_rows)
    is_different_beacon = F.col("a.adv_addr") != F.col("b.adv_addr")
    return (
        pairs.find_matching_pairs(
            stays,
            hot_keys,
            "adv_addr",
            is_different_beacon,
            settled=F.col("mask") == F.col("old"),
        )
        .select(
            F.least("a.adv_addr", "b.adv_addr").alias("adv_a"),
            F.greatest("a.adv_addr", "b.adv_addr").alias("adv_b"),
            "sniffer_addr",
            F.least(first_match_time("a", "b"), first_match_time("b", "a")).alias(
                "first_match"
            ),
            (count_matches("mask") - count_matches("old")).alias("n_matches"),
        )
        .filter(F.col("n_matches") > 0)
        .withColumn("hour_start", period_start("first_match", HOUR_S))
        .groupBy("adv_a", "adv_b", "sniffer_addr", "hour_start")
        .agg(
            F.min("first_match").alias("first_match"),
            F.sum("n_matches").alias("n_matches"),
        )
    )
