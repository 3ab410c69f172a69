"""Plans that report on beacon loans and their holders (people or assets)."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import loans
from earshot.plans import _sql
from earshot.plans._inputs import load_fixes
from earshot.sources.tables import load

_FIXES_WITH_HOLDER = f"""{_sql.FIXES},
held AS (
    SELECT f.*, first(holder_id ORDER BY valid_from DESC, loan_id DESC) AS holder_id
    FROM fixes f JOIN beacon_loans l ON {_sql.LOAN_COVERS_FIX}
    GROUP BY ALL HAVING first(holder_id ORDER BY valid_from DESC, loan_id DESC) IS NOT NULL)"""


def holder_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily presence per holder, attributing each fix to the loan active at the time."""
    return loans.compute_daily_presence(
        load_fixes(spark, data_dir), load(spark, data_dir, "beacon_loans")
    )


HOLDER_DAILY_PRESENCE_SQL = f"""
WITH {_FIXES_WITH_HOLDER}
SELECT holder_id, epoch_ms(t)::DATE AS presence_date, epoch_ms(min(t)) AS first_seen,
       epoch_ms(max(t)) AS last_seen, 10 * count(DISTINCT t) AS seconds_present,
       count(DISTINCT adv_addr) AS n_beacons, count(DISTINCT sniffer_addr) AS n_sniffers
FROM held WHERE holder_id IS NOT NULL GROUP BY ALL
"""


def position_at_loan_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beacon's last known position as of the end of its loan."""
    loans_df = load(spark, data_dir, "beacon_loans")
    return loans.get_positions_at_return(load_fixes(spark, data_dir), loans_df)


POSITION_AT_LOAN_END_SQL = f"""
WITH {_sql.FIXES}
SELECT loan_id, l.adv_addr, sniffer_addr, epoch_ms(t) AS last_seen,
       coalesce(ended - t < 180000, false) AS was_present
FROM (SELECT *, epoch_ms(valid_to) AS ended FROM beacon_loans WHERE valid_to IS NOT NULL) l
ASOF LEFT JOIN fixes f ON l.adv_addr = f.adv_addr AND ended >= t
"""


def missing_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beacons on loan with no fix for three days, which may be lost or out of battery."""
    history = load(spark, data_dir, "fix_history")
    return loans.find_silent_loans(history, load(spark, data_dir, "beacon_loans"))


MISSING_BEACONS_SQL = f"""
WITH {_sql.LATEST}
SELECT loan_id, adv_addr, holder_id, epoch_ms(t) AS last_seen, sniffer_addr AS last_sniffer
FROM (SELECT *, (SELECT max(t) FROM latest) AS now FROM beacon_loans)
LEFT JOIN latest USING (adv_addr)
WHERE epoch_ms(valid_from) <= now - 259200000 AND (valid_to IS NULL OR epoch_ms(valid_to) > now)
  AND (t IS NULL OR t <= now - 259200000)
"""


def holder_roll_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holders' evacuation status (present, left or unaccounted) and last known location."""
    return loans.get_holder_statuses(
        load(spark, data_dir, "fix_history"),
        load(spark, data_dir, "sniffers"),
        load(spark, data_dir, "beacon_loans"),
    )


HOLDER_ROLL_CALL_SQL = f"""
WITH {_FIXES_WITH_HOLDER}
SELECT holder_id,
       CASE WHEN age < 180000 THEN 'present' WHEN lower(trim(zone_kind, ' ')) = 'entrance'
            THEN 'left' ELSE 'unaccounted' END AS status,
       epoch_ms(t) AS last_seen, adv_addr, site_id, floor_no, zone_id
FROM (SELECT *, (SELECT max(t) FROM fixes) - t AS age FROM held)
LEFT JOIN sniffers USING (sniffer_addr) WHERE age < 43200000
QUALIFY row_number() OVER (PARTITION BY holder_id ORDER BY t DESC, adv_addr DESC) = 1
"""
