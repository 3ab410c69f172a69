"""Streaming window scores, each emitted once, after the watermark closes its window."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import add_seconds
from earshot.operators import locate
from earshot.rules import DEFAULT_RULES, Rules


def score_closed_windows(
    readings: DataFrame,
    heartbeats: DataFrame,
    wait_s: int,
    method: str = "mean",
    span_s: int | None = None,
    also_by: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Streaming equivalent of ``locate.sniffer_scores``, with state bounded by the watermark.

    An admitted reading's event time is at most ``rules.clock_lead_s`` after its publish time. The
    latest event time therefore gives a lower bound on publish progress, and the watermark lags it
    just enough never to drop an admitted reading. All scores of a window are emitted in one batch.

    Args:
        readings: Admitted readings, in publish order.
        heartbeats: A stream of ``until`` timestamps up to which windows close even without data.
        wait_s: How long after a window's end its readings may still be published.
        method: How sniffers are scored; one of ``locate.SCORING_METHODS``.
        span_s: Sliding window duration, if longer than ``rules.window_s``.
        also_by: Additional columns to group by.
        rules: The installation's settings.
    """
    span_s = span_s or rules.window_s
    margin_s = (
        math.ceil((rules.clock_lead_s + wait_s) / rules.window_s) * rules.window_s
    )
    heartbeat_events = heartbeats.select(
        add_seconds("until", margin_s).alias("event_time")
    )
    # Spark's watermark starts at the Unix epoch, so earlier windows are held until just after it.
    closes_at = F.greatest("window.end", F.timestamp_seconds(F.lit(1)))
    return (
        readings.unionByName(heartbeat_events, allowMissingColumns=True)
        .withColumn("window", locate.window(span_s, rules.window_s))
        .withColumn("closes_at", closes_at)
        .withWatermark("closes_at", f"{margin_s + span_s} seconds")
        .groupBy("closes_at", "window", "adv_addr", "sniffer_addr", *also_by)
        .agg(
            locate.get_score_aggregate(method).alias("score"),
            F.count("*").alias("n_readings"),
        )
        # Drop heartbeats after aggregating, or the optimizer pushes the filter below the watermark.
        .filter(F.col("score").isNotNull())
        .withColumn("datetime", locate.fix_time("window.end"))
        .drop("closes_at")
    )
