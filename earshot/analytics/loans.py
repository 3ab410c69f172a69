"""Attribute fixes to beacon holders. Loans may overlap, be duplicated or be open-ended."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import DAY_S, HOUR_S, period_number, add_seconds, utc_date
from earshot.functions.values import label_matches
from earshot.operators import positions, timeline
from earshot.operators.partitioning import repartition_by_keys
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize


def with_active_loan(fixes: DataFrame, loans: DataFrame) -> DataFrame:
    """Add the ``loan_id`` and ``holder_id`` of the loan active at the time of each fix, if any.

    Overlaps are resolved by latest ``valid_from``, then highest id. Loans are first split into
    disjoint intervals per beacon and day, so the range join matches at most one row per fix and
    compares it only with the intervals of the same day.
    """
    day = period_number("datetime", DAY_S)
    intervals = materialize(
        _resolve_loan_intervals(loans, fixes.select(day).distinct())
    )
    join_condition = (
        (day == F.col("loan_day"))
        & (F.col("adv_addr") == F.col("loan_addr"))
        & (F.col("starts") <= F.col("datetime"))
        & (F.col("datetime") < F.col("ends"))
    )
    joined = repartition_by_keys(fixes, day, "adv_addr").join(
        intervals, join_condition, "left"
    )
    return joined.select(*fixes.columns, "loan.loan_id", "loan.holder_id")


def _resolve_loan_intervals(loans: DataFrame, days: DataFrame) -> DataFrame:
    """Return disjoint intervals per beacon and day, each with its active ``loan``.

    ``days`` is collected to the driver. It grows only with the time range, not the data volume.
    """
    day_literals = ", ".join(f"{day}L" for (day,) in days.dropna().collect())
    first_day, last_day = (
        period_number(col_name, DAY_S) for col_name in ("valid_from", "valid_to")
    )
    covered_days = F.filter(
        F.expr(f"array({day_literals})").cast("array<long>"),
        lambda day: day.between(first_day, F.coalesce(last_day, day)),
    )
    day_start = F.timestamp_seconds(F.col("loan_day") * DAY_S)
    group_keys = ["loan_addr", "loan_day"]

    def build_interval(start: Column, index: Column) -> Column:
        active_loans = F.filter(
            "claims", lambda claim: (claim["starts"] <= start) & (start < claim["ends"])
        )
        end = F.get("borders", index + 1)
        loan = F.array_max(active_loans["loan"])
        return F.struct(start.alias("starts"), end.alias("ends"), loan.alias("loan"))

    boundaries = F.sort_array(F.array_union("claims.starts", "claims.ends"))
    return (
        loans.withColumns(
            {"loan_addr": F.col("adv_addr"), "loan_day": F.explode(covered_days)}
        )
        # Clip to the day so that all loans spanning it collapse into one row before the shuffle.
        .groupBy(
            *group_keys,
            F.greatest("valid_from", day_start).alias("starts"),
            F.least("valid_to", add_seconds(day_start, DAY_S)).alias("ends"),
        )
        .agg(F.max(F.struct("valid_from", "loan_id", "holder_id")).alias("loan"))
        .groupBy(*group_keys)
        .agg(F.collect_list(F.struct("starts", "ends", "loan")).alias("claims"))
        .withColumn("borders", boundaries)
        .select(*group_keys, F.inline(F.transform("borders", build_interval)))
        .filter(F.col("loan").isNotNull())
    )


def get_fixes_with_holder(fixes: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the fixes that can be attributed to a holder, with ``holder_id`` added."""
    return (
        with_active_loan(fixes, loans)
        .filter(F.col("holder_id").isNotNull())
        .drop("loan_id")
    )


def compute_daily_presence(
    fixes: DataFrame, loans: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate presence per holder and UTC date. Time with several beacons is counted once."""
    return (
        get_fixes_with_holder(fixes, loans)
        .groupBy("holder_id", utc_date("datetime").alias("presence_date"))
        .agg(
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
            (F.count_distinct("datetime") * rules.window_s).alias("seconds_present"),
            F.count_distinct("adv_addr").alias("n_beacons"),
            F.count_distinct("sniffer_addr").alias("n_sniffers"),
        )
    )


def get_positions_at_return(
    fixes: DataFrame, loans: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the beacon's latest fix at or before the end of each ended loan, regardless of age.

    This is an as-of join. Loan end times are unioned with the fixes as rows with a null sniffer,
    and the latest fix is forward-filled onto them, which avoids a many-to-many join.
    """
    ended_loans = loans.select(
        "loan_id", "adv_addr", F.col("valid_to").alias("datetime")
    ).dropna()
    end_times = ended_loans.drop("loan_id").distinct()
    fix = F.when(
        F.col("sniffer_addr").isNotNull(), F.struct("datetime", "sniffer_addr")
    )
    events = fixes.unionByName(end_times, allowMissingColumns=True)
    forward_filled = timeline.with_running_max(
        events, ["adv_addr"], "datetime", fix, "fix"
    )
    was_present = F.col("datetime") < add_seconds("fix.datetime", rules.expiry_s)
    return (
        forward_filled.filter(F.col("sniffer_addr").isNull())
        .join(ended_loans, ["adv_addr", "datetime"])
        .select(
            "loan_id",
            "adv_addr",
            "fix.sniffer_addr",
            F.col("fix.datetime").alias("last_seen"),
            F.coalesce(was_present, F.lit(False)).alias("was_present"),
        )
    )


def find_silent_loans(
    history: DataFrame, loans: DataFrame, silence_s: int = 72 * HOUR_S
) -> DataFrame:
    """Return loans that were active throughout the last ``silence_s`` seconds but had no fix."""
    now = positions.max_fix_time(history.filter(positions.is_complete()))
    cutoff = add_seconds(now, -silence_s)
    is_active = F.col("valid_to").isNull() | (F.col("valid_to") > now)
    return (
        loans.filter((F.col("valid_from") <= cutoff) & is_active)
        .join(positions.get_latest_fixes(history), "adv_addr", "left")
        .filter(F.col("datetime").isNull() | (F.col("datetime") <= cutoff))
        .select(
            "loan_id",
            "adv_addr",
            "holder_id",
            F.col("datetime").alias("last_seen"),
            F.col("sniffer_addr").alias("last_sniffer"),
        )
    )


def get_holder_statuses(
    history: DataFrame,
    sniffers: DataFrame,
    loans: DataFrame,
    shift_s: int = 12 * HOUR_S,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest location and status of each holder seen in the last ``shift_s`` seconds.

    The location is the latest fix across all of the holder's beacons. ``status`` is ``present``
    until that fix expires. After that it is ``left`` if the fix was at an entrance, and otherwise
    ``unaccounted``, meaning the holder may still be inside.
    """
    now = positions.max_fix_time(history.filter(positions.is_complete()))
    recent_fixes = positions.deduplicate_fixes(
        history.filter(F.col("datetime") > add_seconds(now, -shift_s))
    )
    latest_fix = F.max(F.struct("datetime", "adv_addr", "sniffer_addr")).alias("last")
    status = (
        F.when(add_seconds("datetime", rules.expiry_s) > now, "present")
        .when(label_matches("zone_kind", "entrance"), "left")
        .otherwise("unaccounted")
    )
    return (
        get_fixes_with_holder(recent_fixes, loans)
        .groupBy("holder_id")
        .agg(latest_fix)
        .select("holder_id", "last.*")
        .join(sniffers, "sniffer_addr", "left")
        .withColumns({"status": status, "last_seen": F.col("datetime")})
        .select(
            "holder_id",
            "status",
            "last_seen",
            "adv_addr",
            "site_id",
            "floor_no",
            "zone_id",
        )
    )
