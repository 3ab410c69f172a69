"""Day-ahead forecasting of each site's hourly beacon count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import DAY_S, HOUR_S, period_number, utc_hour
from earshot.operators import positions
from earshot.sources.locations import materialize

# Weight of days whose type (weekday or weekend) differs from the target day's. They only matter
# when the history has no day of the same type.
OTHER_DAY_TYPE_WEIGHT = 0.01
# Strength of the global hourly profile used as a prior, in days of a site's own history.
PRIOR_DAYS = 2.0


def compute_hourly_loads(fixes: DataFrame, sniffers: DataFrame) -> DataFrame:
    """Count distinct beacons (``load``) per site, epoch ``day`` and non-empty UTC ``hour``."""
    day = period_number("datetime", DAY_S).cast("int").alias("day")
    return (
        fixes.join(sniffers, "sniffer_addr")
        .groupBy("site_id", day, utc_hour("datetime").alias("hour"))
        .agg(F.count_distinct("adv_addr").alias("load"))
    )


def forecast_day(loads: DataFrame, first_day: int, target_day: int) -> DataFrame:
    """Return the 24 hourly forecasts and actuals of ``target_day`` for each site seen before it.

    A forecast is the site's mean load for that hour over earlier days of the same type. Small
    sites have noisy means, so each mean is shrunk toward the global hourly profile, scaled to the
    site's own level.
    """

    def get_day_weight(day: Column) -> Column:
        is_same_day_type = _is_weekend(day) == _is_weekend(F.lit(target_day))
        return F.when(
            day < target_day,
            F.when(is_same_day_type, 1.0).otherwise(OTHER_DAY_TYPE_WEIGHT),
        )

    past_days = F.sequence(F.lit(min(first_day, target_day - 1)), F.lit(target_day - 1))
    n_days = F.aggregate(
        past_days, F.lit(0.0), lambda acc, day: acc + get_day_weight(day)
    )
    weighted_load = F.sum(get_day_weight(F.col("day")) * F.col("load")).alias(
        "past_load"
    )
    actual = F.sum(F.when(F.col("day") == target_day, F.col("load"))).alias(
        "actual_beacons"
    )

    past_loads = loads.filter(F.col("day") < target_day)
    per_hour = past_loads.groupBy("hour").agg(weighted_load)
    load_fraction = F.col("past_load") / per_hour.select(F.sum("past_load")).scalar()
    # Broadcast the hourly profile, which has at most 24 rows.
    hourly_profile = F.broadcast(per_hour.select("hour", load_fraction.alias("shape")))
    per_site_hour = loads.groupBy("site_id", "hour").agg(weighted_load, actual)

    site_load = F.sum("past_load").over(Window.partitionBy("site_id"))
    prior = site_load / F.col("n_days") * F.col("shape")
    forecast = (F.col("past_load") + PRIOR_DAYS * prior) / (
        F.col("n_days") + PRIOR_DAYS
    )
    hour_start = F.timestamp_seconds(
        F.col("hour").cast("long") * HOUR_S + target_day * DAY_S
    )
    return (
        past_loads.select("site_id")
        .distinct()
        .withColumn("n_days", n_days)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(per_site_hour, ["site_id", "hour"], "left")
        .join(hourly_profile, "hour", "left")
        .fillna(0)
        .withColumns({"hour_start": hour_start, "forecast_beacons": forecast})
        .select("site_id", "hour_start", "actual_beacons", "forecast_beacons")
    )


def backtest(history: DataFrame, sniffers: DataFrame) -> DataFrame:
    """Forecast the last complete UTC date of the history from the days before it."""
    day = period_number("datetime", DAY_S)
    day_range = (
        history.filter(positions.is_complete()).agg(F.min(day), F.max(day)).first()
    )
    first_day, last_day = (value or 0 for value in day_range)
    loads = materialize(
        compute_hourly_loads(positions.deduplicate_fixes(history), sniffers)
    )
    return forecast_day(loads, first_day, last_day - 1)


def _is_weekend(day: Column) -> Column:
    return F.weekday(F.date_from_unix_date(day)) >= 5
