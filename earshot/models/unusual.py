"""Detect days on which a holder's beacon activity deviates from that holder's history.

The baseline uses only earlier days, so a day's result is final once the day is over. A habit
counts as new for as long as it is rare, so a few repetitions of misuse do not make it normal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.analytics.loans import get_fixes_with_holder
from earshot.functions.times import utc_date, utc_hour
from earshot.functions.values import label_matches
from earshot.operators import timeline
from earshot.operators.partitioning import repartition_by_keys
from earshot.rules import DEFAULT_RULES, Rules

# An hour is normal if the holder was active within this many hours of it on earlier days.
HOUR_TOLERANCE = 2
# A habit is new if it occurred on at most this fraction of the earlier days.
RARE_SHARE = 0.15
# A day's hours, sites or routes are anomalous if at least this fraction of them is new.
ANOMALY_SHARE = 0.8
MIN_FIXES = 6
MIN_CROSSINGS = 5
# A beacon that spends this many hours of a day mostly at one sniffer is not being carried.
STATIONARY_HOURS = 12


def flag_unusual_holder_days(
    fixes: DataFrame,
    sniffers: DataFrame,
    loans: DataFrame,
    max_probability: float = 0.2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per holder and UTC date, with novelty metrics and any reasons for flagging it.

    ``reasons`` may contain:

    * ``odd_hours``, ``new_site``, ``new_routes``: most of the day's fixes or zone crossings are
      rare on earlier days, e.g. because someone else is carrying the beacon;
    * ``new_restricted_access``: time in restricted zones by a holder rarely seen in one before;
    * ``lying_still``: a beacon stayed at one sniffer for half the day, suggesting it was lost;
    * ``site_jump``: a beacon changed site without a time gap, suggesting a cloned address.

    An anomaly other than ``site_jump`` is only reported if it is rare for that holder: its
    probability, estimated from the earlier days by Laplace's rule of succession, must not exceed
    ``max_probability``. Holders with little history or no routine are therefore not flagged for
    it. ``surprise`` is the total surprisal of these anomalies in bits, whether reported or not.
    """
    observations = repartition_by_keys(
        _count_habit_observations(get_fixes_with_holder(fixes, loans), sniffers, rules),
        "holder_id",
    )
    holder_window = Window.partitionBy("holder_id").orderBy("activity_date")
    habit_window = Window.partitionBy("holder_id", "habit", "value").orderBy(
        "activity_date"
    )
    is_rare = F.row_number().over(habit_window) - 1 <= RARE_SHARE * F.col(
        "n_earlier_days"
    )
    stationary_hours = F.max(F.when(F.col("habit") == "rest", F.col("n")))

    def sum_counts(habit: str, only_new: bool = False) -> Column:
        is_included = (F.col("habit") == habit) & (
            F.col("is_new") | F.lit(not only_new)
        )
        return F.sum(F.when(is_included, F.col("n")).otherwise(0))

    def get_new_share(habit: str) -> Column:
        return F.coalesce(
            F.try_divide(sum_counts(habit, True), sum_counts(habit)), F.lit(0.0)
        )

    def is_mostly_new(habit: str, min_count: int) -> Column:
        return (get_new_share(habit) >= ANOMALY_SHARE) & (
            sum_counts(habit) >= min_count
        )

    anomaly_flags = {
        "odd_hours": is_mostly_new("hour", MIN_FIXES),
        "new_site": is_mostly_new("site", MIN_FIXES),
        "new_routes": is_mostly_new("route", MIN_CROSSINGS),
        "new_restricted_access": is_mostly_new("restricted", MIN_FIXES),
        "lying_still": stationary_hours >= STATIONARY_HOURS,
    }
    holder_days = (
        observations.withColumn(
            "n_earlier_days", F.dense_rank().over(holder_window).cast("long") - 1
        )
        .withColumn("is_new", is_rare & (F.col("n_earlier_days") > 0))
        .groupBy("holder_id", "activity_date", "n_earlier_days")
        .agg(
            sum_counts("hour").alias("n_fixes"),
            *(
                get_new_share(habit).alias(f"new_{habit}_share")
                for habit in ("hour", "site", "route")
            ),
            sum_counts("jump").alias("n_site_jumps"),
            stationary_hours.alias("still_hours"),
            *(flag.alias(name) for name, flag in anomaly_flags.items()),
        )
    )

    # The running count includes the flagged day itself, which supplies the +1 in Laplace's rule.
    probabilities = {
        name: F.when(
            F.col(name),
            F.count_if(name).over(holder_window) / (F.col("n_earlier_days") + 2),
        )
        for name in anomaly_flags
    }
    reasons = [
        F.when(prob <= max_probability, name) for name, prob in probabilities.items()
    ]
    reasons.append(F.when(F.col("n_site_jumps") > 0, "site_jump"))
    scored_days = holder_days.withColumns(
        {
            "surprise": sum(
                F.coalesce(-F.log2(prob), F.lit(0.0)) for prob in probabilities.values()
            ),
            "reasons": F.array(*reasons),
        }
    )
    scored_days = scored_days.withColumn("reasons", F.array_compact("reasons"))
    return scored_days.withColumn("is_unusual", F.size("reasons") > 0).drop(
        *anomaly_flags
    )


def _count_habit_observations(
    holder_fixes: DataFrame, sniffers: DataFrame, rules: Rules
) -> DataFrame:
    """Count the fixes per holder, date, ``habit`` and ``value`` as ``n``.

    For the ``rest`` habit, ``n`` is the number of hours that a beacon spent mostly at one sniffer.
    """
    enriched_fixes = holder_fixes.join(sniffers, "sniffer_addr", "left")
    fixes_with_previous = timeline.with_adjacent(
        enriched_fixes,
        ["adv_addr"],
        "datetime",
        ["site_id", "zone_id"],
        rules.expiry_s,
        previous=-1,
    )
    zone_pair = F.array("previous.zone_id", "zone_id")
    fix_counts = fixes_with_previous.groupBy(
        "slice",
        "adv_addr",
        "holder_id",
        "sniffer_addr",
        utc_date("datetime").alias("activity_date"),
        utc_hour("datetime").alias("hour"),
        F.col("site_id").alias("site"),
        F.when(
            zone_pair[0] != zone_pair[1], F.sort_array(zone_pair).cast("string")
        ).alias("route"),
        F.when(label_matches("zone_kind", "restricted"), True).alias("restricted"),
        F.when(F.col("previous.site_id") != F.col("site_id"), True).alias("jump"),
    ).count()
    hour_window = Window.partitionBy("slice", "adv_addr", "holder_id")
    sniffer_window = Window.partitionBy(
        "slice", "adv_addr", "holder_id", "sniffer_addr"
    )
    is_stationary = 2 * F.sum("count").over(sniffer_window) >= F.sum("count").over(
        hour_window
    )
    is_first_row = F.row_number().over(sniffer_window.orderBy("count")) == 1
    fix_counts = fix_counts.withColumn("rests", is_stationary & is_first_row)

    def make_observation(habit: str, value: Column, count: Column) -> Column:
        return F.struct(
            F.lit(habit).alias("habit"),
            value.cast("string").alias("value"),
            count.alias("n"),
        )

    habits = ("hour", "site", "route", "restricted", "jump")
    observations = [
        make_observation(habit, F.col(habit), F.col("count")) for habit in habits
    ]
    observations.append(
        make_observation(
            "rest", F.array("adv_addr", "sniffer_addr"), F.col("rests").cast("long")
        )
    )
    # Emit nearby hours with a zero count, so they enter the baseline without adding any fixes.
    nearby_hours = [
        make_observation(
            "hour", F.pmod(F.col("hour") + offset, F.lit(24)), F.lit(0).cast("long")
        )
        for offset in range(-HOUR_TOLERANCE, HOUR_TOLERANCE + 1)
        if offset
    ]
    observation_array = F.array(*observations, *nearby_hours)
    habit_keys = ["holder_id", "activity_date", "habit", "value"]
    beacon_hour_keys = ["slice", "adv_addr"]
    hourly_counts = (
        fix_counts.select(
            *beacon_hour_keys, "holder_id", "activity_date", F.inline(observation_array)
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*beacon_hour_keys, *habit_keys)
        .agg(F.sum("n").alias("n"))
    )
    return (
        repartition_by_keys(hourly_counts, *habit_keys)
        .groupBy(*habit_keys)
        .agg(F.sum("n").alias("n"))
    )
