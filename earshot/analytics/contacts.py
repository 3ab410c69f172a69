"""Contact detection between beacons. Input fixes must have one row per beacon and timestamp.

A *meeting* is two beacons having a fix at the same sniffer and time. A *stay* is a bitmask of the
time slots in which a beacon was at one sniffer, for one time block and phase.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.values import argmax
from earshot.operators import graphs, pairs
from earshot.operators.partitioning import STRIPE_ROWS, find_skewed_keys, join_summary
from earshot.sources.locations import materialize

_VENUE = ["block", "phase", "sniffer_addr"]


def find_contacts(
    fixes: DataFrame, min_meetings: int = 6, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Return every beacon pair with at least ``min_meetings`` meetings, with exact counts.

    Prefix filtering avoids generating pairs for short-lived hot keys. Each beacon's stays on its
    hottest keys are deferred, as long as they total fewer than ``min_meetings`` fixes. A true
    contact still appears in the least skewed block that the pair shares, and the deferred stays
    are looked up only for the candidate pairs found that way.
    """
    return _compute_contacts(
        *_build_stays_and_hot_keys(fixes, stripe_rows), min_meetings
    )


def _build_stays_and_hot_keys(
    fixes: DataFrame, stripe_rows: int
) -> tuple[DataFrame, DataFrame]:
    stays = materialize(
        pairs.build_slot_masks(fixes, ["sniffer_addr", "adv_addr"], "datetime")
    )
    return stays.withColumn("is_core", F.lit(False)), find_skewed_keys(
        stays, _VENUE, stripe_rows
    )


def _compute_contacts(
    stays: DataFrame, hot_keys: DataFrame, min_meetings: int
) -> DataFrame:
    if not hot_keys.isEmpty():
        hot_key_stays = stays.join(hot_keys, _VENUE)
        deferred_stays = materialize(
            _select_brief_hot_key_stays(hot_key_stays, min_meetings - 1)
        )
        # The lookups cost about half as much as the comparisons, so defer only if it saves that much.
        if 2 * _count_comparisons(deferred_stays) >= _count_comparisons(hot_key_stays):
            remaining_stays = stays.join(deferred_stays, [*_VENUE, "adv_addr"], "anti")
            candidates = materialize(
                _aggregate_meetings_by_sniffer(
                    _find_meetings(remaining_stays, hot_keys)
                )
            )
            return _aggregate_pair_totals(
                candidates.union(
                    _aggregate_meetings_by_sniffer(
                        _looked_up(candidates, deferred_stays, stays)
                    )
                ),
                min_meetings,
            )
    return _aggregate_pair_totals(
        _aggregate_meetings_by_sniffer(_find_meetings(stays, hot_keys)), min_meetings
    )


def _count_comparisons(hot_key_stays: DataFrame) -> int:
    return hot_key_stays.agg(F.sum("stripes")).first()[0] or 0


def _select_brief_hot_key_stays(hot_key_stays: DataFrame, max_fixes: int) -> DataFrame:
    hottest_first_window = Window.partitionBy("adv_addr").orderBy(
        F.desc("stripes"), *_VENUE
    )
    return (
        hot_key_stays.withColumn("place", F.row_number().over(hottest_first_window))
        .filter(F.col("place") <= max_fixes)
        .withColumn("n_fixes", F.sum(F.bit_count("mask")).over(hottest_first_window))
        .filter(F.col("n_fixes") <= max_fixes)
        .select(*_VENUE, "adv_addr", "mask", "stripes")
    )


def _find_meetings(stays: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return the shared slots per pair and block, skipping pairs where both are ``is_core``."""
    shared_mask = F.col("a.mask").bitwiseAND(F.col("b.mask"))
    matched_pairs = pairs.find_matching_pairs(
        stays, hot_keys, "adv_addr", shared_mask != 0, settled=F.col("is_core")
    )
    return matched_pairs.select(
        F.least("a.adv_addr", "b.adv_addr").alias("adv_a"),
        F.greatest("a.adv_addr", "b.adv_addr").alias("adv_b"),
        *_VENUE,
        shared_mask.alias("shared"),
    )


def _looked_up(found: DataFrame, aside: DataFrame, stays: DataFrame) -> DataFrame:
    """Look up meetings of the pairs in ``found`` within either beacon's deferred stays (``aside``)."""
    candidate_pairs = found.select("adv_a", "adv_b").distinct()
    partners = candidate_pairs.union(candidate_pairs.select("adv_b", "adv_a")).toDF(
        "adv_addr", "partner"
    )
    partner_stays = stays.select(*_VENUE, "adv_addr", "mask").toDF(
        *_VENUE, "partner", "their_mask"
    )
    return (
        aside.join(partners, "adv_addr")
        .join(partner_stays, [*_VENUE, "partner"])
        .select(
            F.least("adv_addr", "partner").alias("adv_a"),
            F.greatest("adv_addr", "partner").alias("adv_b"),
            *_VENUE,
            F.col("mask").bitwiseAND(F.col("their_mask")).alias("shared"),
        )
        .filter(F.col("shared") != 0)
        .distinct()
    )


def _aggregate_meetings_by_sniffer(meetings: DataFrame) -> DataFrame:
    shared_mask = F.col("shared")
    phase = F.col("phase")
    return meetings.groupBy("adv_a", "adv_b", "sniffer_addr").agg(
        F.sum(F.bit_count(shared_mask)).alias("n_meetings"),
        F.min(pairs.first_time(shared_mask, phase)).alias("first_met"),
        F.max(pairs.last_time(shared_mask, phase)).alias("last_met"),
    )


def _aggregate_pair_totals(
    meetings_by_sniffer: DataFrame, min_meetings: int
) -> DataFrame:
    totals = meetings_by_sniffer.groupBy("adv_a", "adv_b").agg(
        F.sum("n_meetings").alias("n_meetings"),
        F.count_distinct("sniffer_addr").alias("n_sniffers"),
        F.min("first_met").alias("first_met"),
        F.max("last_met").alias("last_met"),
    )
    return totals.filter(F.col("n_meetings") >= min_meetings)


def contact_groups(
    fixes: DataFrame, min_meetings: int = 6, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Return the smallest address and size of each beacon's connected component of contacts.

    A component needs only enough edges to stay connected. Beacons that remain together on a hot
    key are connected with one edge each, and are then compared only with non-members.
    """
    stays, hot_keys = _build_stays_and_hot_keys(fixes, stripe_rows)
    if hot_keys.isEmpty() or min_meetings > pairs.BLOCK_SLOTS:
        edges = _compute_contacts(stays, hot_keys, min_meetings).select(
            "adv_a", "adv_b"
        )
    else:
        hot_key_stays = stays.join(hot_keys, _VENUE)
        seed_components = graphs.connected_components(
            _link_by_shared_runs(hot_key_stays, min_meetings)
        )
        flagged_stays = _flag_core_members(stays, hot_key_stays, seed_components)
        edges = seed_components.union(
            _compute_contacts(flagged_stays, hot_keys, min_meetings).select(
                "adv_a", "adv_b"
            )
        )
    roots = graphs.connected_components(edges).toDF("adv_addr", "root")
    sizes = roots.groupBy(F.col("root").alias("group_addr")).agg(
        F.count("*").alias("n_others")
    )
    group_size = (F.coalesce("n_others", F.lit(0)) + 1).alias("group_size")
    beacons = stays.select("adv_addr").distinct().join(roots, "adv_addr", "left")
    members = beacons.withColumn("group_addr", F.coalesce("root", "adv_addr"))
    return join_summary(members, sizes, ["group_addr"]).select(
        "adv_addr", "group_addr", group_size
    )


def _link_by_shared_runs(hot_key_stays: DataFrame, length: int) -> DataFrame:
    """Link beacons that share ``length`` consecutive slots to the smallest address among them.

    All such beacons are contacts of each other, so one edge per beacon is enough.
    """
    run_masks = [
        (2**length - 1) << start for start in range(pairs.BLOCK_SLOTS - length + 1)
    ]
    run_members = hot_key_stays.withColumn("run", F.explode(F.lit(run_masks))).filter(
        F.col("mask").bitwiseAND(F.col("run")) == F.col("run")
    )
    hubs = run_members.groupBy(*_VENUE, "run").agg(F.min("adv_addr").alias("hub"))
    return (
        join_summary(run_members, hubs, [*_VENUE, "run"])
        .select("adv_addr", "hub")
        .distinct()
    )


def _flag_core_members(
    stays: DataFrame, hot_key_stays: DataFrame, seed_components: DataFrame
) -> DataFrame:
    """Set ``is_core`` for members of the largest of the ``seed_components`` on each hot key."""
    roots = seed_components.toDF("adv_addr", "root")
    component_sizes = (
        hot_key_stays.join(roots, "adv_addr").groupBy(*_VENUE, "root").count()
    )
    largest_components = component_sizes.groupBy(*_VENUE).agg(
        argmax("root", "count").alias("core")
    )
    stays_with_core = join_summary(
        stays.join(roots, "adv_addr", "left"), largest_components, _VENUE
    )
    is_core = F.coalesce(F.col("root") == F.col("core"), F.lit(False))
    return materialize(
        stays_with_core.withColumn("is_core", is_core).select(stays.columns)
    )
