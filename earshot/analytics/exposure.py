"""Trace how contamination from restricted zones could spread between beacons within a day."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import DAY_S, MICROS_PER_S, period_number
from earshot.functions.values import label_matches
from earshot.operators import graphs
from earshot.operators.partitioning import find_skewed_keys, estimate_num_partitions
from earshot.sources.locations import materialize

_DAY_MICROS = DAY_S * MICROS_PER_S
_TIME_BUCKET_S = 600


def trace_exposures(
    fixes: DataFrame, sniffers: DataFrame, block_rows: int = graphs.BLOCK_ROWS
) -> DataFrame:
    """Return each beacon's earliest exposure per UTC date, along with the source beacon.

    A beacon is exposed at a restricted sniffer (null ``source_addr``), or by sharing a sniffer and
    time with one that was exposed strictly earlier that date. Exposure propagates to each
    co-located group at once, so no pairs are generated. Chains may have any length.
    """
    flagged_fixes = materialize(_flag_colocated_fixes(fixes, sniffers))
    restricted_sniffers = sniffers.filter(label_matches("zone_kind", "restricted"))
    direct_exposures = flagged_fixes.join(
        restricted_sniffers, "sniffer_addr", "semi"
    ).select(
        "day",
        "adv_addr",
        F.col("time").alias("since"),
        F.lit(None).cast("string").alias("source"),
    )
    exposures = graphs.propagate_min_labels(
        materialize(_get_colocated_fixes(flagged_fixes, block_rows)),
        direct_exposures,
        group="day",
        node="adv_addr",
        unit=["area"],
        relax=_propagate_exposures,
        block_rows=block_rows,
    )
    return exposures.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("exposure_date"),
        "adv_addr",
        F.timestamp_micros(F.col("day") * _DAY_MICROS + F.col("since")).alias(
            "exposed_at"
        ),
        F.col("source").alias("source_addr"),
    )


def _flag_colocated_fixes(fixes: DataFrame, sniffers: DataFrame) -> DataFrame:
    """Return each fix with its ``day``, ``time``, site and co-location flag (``has_company``).

    Fixes are clustered by sniffer and time bucket. Rows in a cluster mostly repeat the same
    beacons, so downstream files and shuffles compress well.
    """
    partition_key = F.xxhash64(
        period_number("datetime", _TIME_BUCKET_S), "sniffer_addr"
    )
    colocation_window = Window.partitionBy("spell", "datetime", "sniffer_addr")
    return (
        fixes.withColumn("spell", partition_key)
        .repartition(estimate_num_partitions(fixes), "spell")
        .select(
            period_number("datetime", DAY_S).alias("day"),
            "adv_addr",
            F.pmod(F.unix_micros("datetime"), F.lit(_DAY_MICROS)).alias("time"),
            "sniffer_addr",
            (F.count("sniffer_addr").over(colocation_window) > 1).alias("has_company"),
        )
        .join(sniffers.select("sniffer_addr", "site_id"), "sniffer_addr", "left")
    )


def _infer_home_sites(fixes: DataFrame) -> DataFrame:
    """Infer each unlisted sniffer's ``home`` as the most common same-day site of its beacons."""
    beacon_day_keys = ["day", "adv_addr"]
    beacon_sites = fixes.groupBy(*beacon_day_keys).agg(F.min("site_id").alias("home"))
    unlisted_visits = (
        fixes.filter(F.col("site_id").isNull())
        .select(*beacon_day_keys, "sniffer_addr")
        .distinct()
    )
    return (
        unlisted_visits.join(beacon_sites, beacon_day_keys)
        .groupBy("sniffer_addr")
        .agg(F.mode("home").alias("home"))
    )


def _get_colocated_fixes(flagged_fixes: DataFrame, block_rows: int) -> DataFrame:
    """Return the co-located fixes with an ``area`` key whose rows are kept in the same block.

    Exposure chains rarely leave a site and its unlisted sniffers, so these form one area. A site
    too large for a block is split. Areas affect only the number of iterations, never the result.
    """
    colocated = flagged_fixes.filter("has_company")
    fixes_with_site = colocated.join(
        materialize(_infer_home_sites(colocated)), "sniffer_addr", "left"
    )
    fixes_with_site = fixes_with_site.withColumn(
        "site_id", F.coalesce("site_id", "home")
    )
    skewed_sites = find_skewed_keys(fixes_with_site, ["day", "site_id"], block_rows)
    unskewed_site_id = F.when(F.col("stripes").isNull(), F.col("site_id"))
    area = F.coalesce(unskewed_site_id, F.xxhash64("time", "sniffer_addr")).alias(
        "area"
    )
    fixes_with_skew = fixes_with_site.join(skewed_sites, ["day", "site_id"], "left")
    return fixes_with_skew.select("day", "adv_addr", "time", "sniffer_addr", area)


def _propagate_exposures(block: pa.Table) -> Iterator[tuple]:
    sort_cols = ["time", "sniffer_addr", "adv_addr"]
    block = block.select([*sort_cols, "since"]).sort_by(
        [(name, "ascending") for name in sort_cols]
    )
    times, sniffer_addrs, adv_addrs, exposure_times = (
        column.to_numpy() for column in block.columns
    )
    is_exposed = ~np.isnan(exposure_times)
    exposed_at = dict(zip(adv_addrs[is_exposed], exposure_times[is_exposed].tolist()))
    is_boundary = (times[1:] != times[:-1]) | (sniffer_addrs[1:] != sniffer_addrs[:-1])
    group_boundaries = np.flatnonzero(np.r_[True, is_boundary, True]).tolist()
    times = times.tolist()
    adv_addrs = adv_addrs.tolist()
    for start, end in pairwise(group_boundaries):
        time, beacons = times[start], adv_addrs[start:end]
        sources = [beacon for beacon in beacons if exposed_at.get(beacon, time) < time]
        if 0 < len(sources) < len(beacons):
            for beacon in set(beacons).difference(sources):
                exposed_at[beacon] = time
                yield beacon, time, sources[0]
