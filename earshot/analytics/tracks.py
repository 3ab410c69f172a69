"""Beacon movement analytics: stays, moves and routes. Fixes must be unique per beacon and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import millis_between, add_seconds, utc_date
from earshot.operators import timeline
from earshot.rules import DEFAULT_RULES, Rules
from earshot.sources.locations import materialize


def with_adjacent_fixes(
    fixes: DataFrame, rules: Rules = DEFAULT_RULES, **offsets: int
) -> DataFrame:
    """Add lag/lead fixes from the same visit at named offsets, e.g. ``previous=-1, following=1``."""
    return timeline.with_adjacent(
        fixes, ["adv_addr"], "datetime", ["sniffer_addr"], rules.expiry_s, **offsets
    )


def is_move() -> Column:
    """Return whether the sniffer changed since the ``previous`` fix; null at the start of a visit."""
    return F.col("previous.sniffer_addr") != F.col("sniffer_addr")


def _is_same_sniffer(adjacent_col: str) -> Column:
    return F.col(adjacent_col)["sniffer_addr"].eqNullSafe(F.col("sniffer_addr"))


def summarize_beacon_days(fixes: DataFrame) -> DataFrame:
    """Summarize fixes per beacon and UTC date, counting sniffer changes across gaps of any length."""
    sniffer = F.col("sniffer_addr")
    with_previous = timeline.with_preceding(
        fixes, ["adv_addr"], "datetime", sniffer, previous=1
    )
    return with_previous.groupBy(
        "adv_addr", utc_date("datetime").alias("fix_date")
    ).agg(
        F.count("*").alias("n_fixes"),
        F.count_if(F.col("previous") != sniffer).alias("n_changes"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.max_by(sniffer, "datetime").alias("last_sniffer"),
    )


def compute_stays(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize a beacon's consecutive fixes at one sniffer into stays lasting ``dwell_s``."""
    slice_window = Window.partitionBy("slice", "adv_addr").orderBy("datetime")
    arrival = F.when(~_is_same_sniffer("previous"), F.col("datetime"))
    segments = (
        with_adjacent_fixes(fixes, rules, previous=-1, following=1)
        .withColumn("arrival", F.max(arrival).over(slice_window))
        .groupBy("slice", "adv_addr", "sniffer_addr", "arrival")
        .agg(
            F.max("datetime").alias("last_fix"),
            F.count("*").alias("n_fixes"),
            F.bool_or(~_is_same_sniffer("following")).alias("ends"),
        )
    )
    # Only segments split by a slice boundary (at most two per slice) share the null partition key.
    enclosing_slice = F.when(
        F.col("arrival").isNotNull() & F.col("ends"), F.col("slice")
    )
    merge_window = Window.partitionBy("whole_in", "adv_addr").orderBy("last_fix")
    dwell_s = millis_between("first_fix", "last_fix") / 1000 + rules.window_s
    return (
        segments.withColumn("whole_in", enclosing_slice)
        .withColumn("first_fix", F.max("arrival").over(merge_window))
        .groupBy("whole_in", "adv_addr", "sniffer_addr", "first_fix")
        .agg(F.max("last_fix").alias("last_fix"), F.sum("n_fixes").alias("n_fixes"))
        .select("adv_addr", "first_fix", "last_fix", "sniffer_addr", "n_fixes")
        .withColumn("dwell_s", dwell_s)
    )


def debounce(
    fixes: DataFrame, min_streak: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``stable_sniffer``, which changes mid-visit only after ``min_streak`` consecutive fixes."""
    if min_streak < 2:
        raise ValueError("debouncing needs at least two wins in a row")
    lag_offsets = {f"back_{lag}": -lag for lag in range(1, min_streak)}
    has_streak = F.lit(True)
    for lag_col in lag_offsets:
        has_streak &= _is_same_sniffer(lag_col)
    flagged = with_adjacent_fixes(fixes, rules, **lag_offsets).select(
        "adv_addr",
        "datetime",
        "sniffer_addr",
        (F.col("back_1").isNull() | has_streak).alias("holds"),
    )
    confirmed_fix = F.when(F.col("holds"), F.struct("datetime", "sniffer_addr"))
    forward_filled = timeline.with_running_max(
        materialize(flagged),
        ["adv_addr"],
        "datetime",
        confirmed_fix,
        "anchor",
        like=fixes,
    )
    stable_sniffer = F.col("anchor.sniffer_addr").alias("stable_sniffer")
    return forward_filled.select("adv_addr", "datetime", "sniffer_addr", stable_sniffer)


def extract_moves(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per sniffer change within a visit, with the timestamp of the later fix."""
    return (
        with_adjacent_fixes(fixes, rules, previous=-1)
        .filter(is_move())
        .select(
            "adv_addr",
            "datetime",
            F.col("previous.sniffer_addr").alias("from_sniffer"),
            F.col("sniffer_addr").alias("to_sniffer"),
        )
    )


def count_transitions(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count moves and beacons per ordered sniffer pair, with its share of the origin's moves."""
    transitions = (
        extract_moves(fixes, rules)
        .groupBy("from_sniffer", "to_sniffer")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("adv_addr").alias("n_beacons"),
        )
    )
    total_outgoing = F.sum("n_moves").over(Window.partitionBy("from_sniffer"))
    return transitions.withColumn("share", F.col("n_moves") / total_outgoing)


def count_flaps(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count flaps (A -> B -> A in consecutive windows) per home sniffer A and rival sniffer B."""
    is_flap = (
        is_move()
        & _is_same_sniffer("earlier")
        & (F.col("previous.datetime") == add_seconds("datetime", -rules.window_s))
        & (F.col("earlier.datetime") == add_seconds("datetime", -2 * rules.window_s))
    )
    # Fixes that do not end a flap are grouped under a null rival, so the sniffer total includes them.
    counts = (
        with_adjacent_fixes(fixes, rules, previous=-1, earlier=-2)
        .groupBy(
            F.col("sniffer_addr").alias("home_sniffer"),
            F.when(is_flap, F.col("previous.sniffer_addr")).alias("rival_sniffer"),
        )
        .agg(
            F.count("*").alias("n_flaps"),
            F.count_distinct(F.when(is_flap, F.col("adv_addr"))).alias("n_beacons"),
        )
    )
    total_fixes = F.sum("n_flaps").over(Window.partitionBy("home_sniffer"))
    flap_rates = counts.withColumn("flap_rate", F.col("n_flaps") / total_fixes)
    return flap_rates.filter(F.col("rival_sniffer").isNotNull())


def find_frequent_routes(
    fixes: DataFrame, sniffers: DataFrame, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` most frequent three-zone sequences per site.

    Only fixes at sniffers with a zone count. A sequence never spans sites or a gap in presence.
    """
    zones = sniffers.select("sniffer_addr", "site_id", "zone_id").dropna(
        subset="zone_id"
    )
    with_previous = timeline.with_adjacent(
        fixes.join(zones, "sniffer_addr"),
        ["adv_addr"],
        "datetime",
        ["site_id", "zone_id"],
        rules.expiry_s,
        previous=-1,
    )
    previous_zone = F.when(
        F.col("previous.site_id") == F.col("site_id"), F.col("previous.zone_id")
    )
    zone_changes = (
        with_previous.withColumns({"zone_2": previous_zone, "zone_3": F.col("zone_id")})
        .filter(~F.col("zone_2").eqNullSafe(F.col("zone_3")))
        .select("slice", "adv_addr", "datetime", "site_id", "zone_2", "zone_3")
    )
    trips = timeline.with_preceding(
        zone_changes, ["adv_addr"], "datetime", F.col("zone_2"), zone_1=1
    )
    route_cols = ["zone_1", "zone_2", "zone_3"]
    rank_window = Window.partitionBy("site_id").orderBy(F.desc("n_trips"), *route_cols)
    return (
        trips.dropna(subset=route_cols)
        .groupBy("site_id", *route_cols)
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("adv_addr").alias("n_beacons"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select("site_id", "route_rank", *route_cols, "n_trips", "n_beacons")
    )
