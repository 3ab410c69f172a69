"""Sniffer network diagnostics: health, coverage overlap, redundancy and discarded traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.analytics.quality import estimate_clock_skews, locate_with_margin
from earshot.functions.values import argmax, is_valid_rssi
from earshot.operators import admission, pairs
from earshot.operators.partitioning import find_skewed_keys
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize

_VENDOR_PREFIX_LENGTH = len("00:00:00")


def compute_sniffer_health(readings: DataFrame, sniffers: DataFrame) -> DataFrame:
    """Compute traffic, invalid RSSI counts and clock skew for every listed or reporting sniffer.

    Expects all readings, including foreign ones. Only ``n_deliveries`` counts redeliveries.
    """
    reading_cols = [
        "reading_id",
        "sniffer_addr",
        "adv_addr",
        "rssi",
        "event_time",
        "publish_time",
    ]
    # Redeliveries are rare, so offset them with negative-weight rows instead of rewriting the data.
    duplicate_offsets = readings.groupBy(*reading_cols).agg(
        (1 - F.count("*")).alias("weight")
    )
    weight = F.col("weight")
    weighted_readings = readings.select(*reading_cols, F.lit(1).alias("weight")).union(
        materialize(duplicate_offsets.filter(weight < 0))
    )
    count_exprs = {
        "n_deliveries": F.count_if(weight > 0),
        "n_readings": F.sum(weight),
        "n_advertisers": F.count_distinct("adv_addr"),
        "n_bad_rssi": F.sum(F.when(~is_valid_rssi(), weight)),
    }
    traffic = weighted_readings.groupBy("sniffer_addr").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("publish_time").alias("last_published"),
    )
    status = (
        F.when(F.col("n_readings").isNull(), "silent")
        .when(F.col("is_listed"), "active")
        .otherwise("unlisted")
    )
    return (
        traffic.join(
            estimate_clock_skews(weighted_readings, weight), "sniffer_addr", "left"
        )
        .join(sniffers.withColumn("is_listed", F.lit(True)), "sniffer_addr", "full")
        .select(
            "sniffer_addr",
            status.alias("status"),
            *count_exprs,
            "last_published",
            "skew_ms",
        )
        .fillna(0, list(count_exprs))
    )


def compute_sniffer_overlaps(
    readings: DataFrame, sniffers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the shared sighting count and Jaccard ``overlap`` per same-site sniffer pair.

    A sighting is a distinct combination of beacon and time window.
    """
    sightings = pairs.build_slot_masks(
        readings, ["adv_addr", "sniffer_addr"], admission.window_start(rules)
    )
    sightings = materialize(
        sightings.join(sniffers.select("sniffer_addr", "site_id"), "sniffer_addr")
    )
    totals = sightings.groupBy("sniffer_addr").agg(F.sum(F.bit_count("mask")))
    join_keys = ["block", "site_id", "adv_addr"]
    shared_mask = F.col("a.mask").bitwiseAND(F.col("b.mask"))
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_shared")
    return (
        pairs.find_matching_pairs(
            sightings,
            find_skewed_keys(sightings, join_keys),
            "sniffer_addr",
            shared_mask != 0,
        )
        .groupBy(
            F.col("a.sniffer_addr").alias("sniffer_a"),
            F.col("b.sniffer_addr").alias("sniffer_b"),
            "site_id",
        )
        .agg(F.sum(F.bit_count(shared_mask)).alias("n_shared"))
        .join(totals.toDF("sniffer_a", "n_a"), "sniffer_a")
        .join(totals.toDF("sniffer_b", "n_b"), "sniffer_b")
        .withColumn("overlap", F.col("n_shared") / union_size)
        .select("sniffer_a", "sniffer_b", "site_id", "n_shared", "overlap")
    )


def compute_failure_impact(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the fixes lost or reassigned if each sniffer failed, and find its main backup.

    A fix falls back to the runner-up when its sniffer fails, so one pass covers all sniffers.
    """
    has_backup = F.col("runner_up").isNotNull()
    return (
        locate_with_margin(readings, rules)
        .groupBy("sniffer_addr", "runner_up")
        .count()
        .groupBy("sniffer_addr")
        .agg(
            F.sum("count").alias("n_won"),
            F.sum(F.when(has_backup, 0).otherwise(F.col("count"))).alias("n_lost"),
            F.sum(F.when(has_backup, F.col("count")).otherwise(0)).alias("n_moved"),
            argmax("runner_up", F.when(has_backup, F.col("count"))).alias(
                "main_backup"
            ),
        )
    )


def summarize_foreign_devices(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the readings discarded by the device filter, by cause and vendor prefix.

    ``n_recoverable`` counts the rows that would pass after normalizing case, spaces and dashes.
    """
    is_own_beacon = admission.is_own_beacon(rules)
    is_own_sniffer = admission.is_own_sniffer(rules)

    def has_prefix_when_normalized(addr_col: str, prefix: str) -> Column:
        return F.translate(F.lower(F.trim(addr_col)), "-", ":").startswith(prefix)

    is_recoverable = has_prefix_when_normalized(
        "adv_addr", rules.beacon_prefix
    ) & has_prefix_when_normalized("sniffer_addr", rules.sniffer_prefix)
    cause = (
        F.when(is_own_sniffer, "beacon")
        .when(is_own_beacon, "sniffer")
        .otherwise("both")
    )
    discarded = readings.filter(~(is_own_beacon & is_own_sniffer)).withColumns(
        {
            "cause": cause,
            "adv_prefix": F.substring("adv_addr", 1, _VENDOR_PREFIX_LENGTH),
        }
    )
    group_keys = ["cause", "adv_prefix"]
    device_keys = [*group_keys, "adv_addr"]
    vendor_keys = [*group_keys, "adv_constructor"]
    counts = discarded.groupingSets(
        [device_keys, vendor_keys], *device_keys, "adv_constructor"
    ).agg(
        (F.grouping("adv_addr") == 1).alias("is_maker"),
        F.count("*").alias("n"),
        F.count_if(is_recoverable).alias("n_recoverable"),
    )

    def vendor_level_count(count_col: str) -> Column:
        return F.when(F.col("is_maker"), F.col(count_col))

    return counts.groupBy(*group_keys).agg(
        F.sum(vendor_level_count("n")).alias("n_readings"),
        F.count_if(~F.col("is_maker")).alias("n_devices"),
        F.sum(vendor_level_count("n_recoverable")).alias("n_recoverable"),
        argmax("adv_constructor", vendor_level_count("n")).alias("top_constructor"),
    )
