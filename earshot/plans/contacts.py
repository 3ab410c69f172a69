"""Contact tracing and co-location queries."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import companions, contacts, exposure
from earshot.plans import _sql
from earshot.plans._inputs import load_fixes
from earshot.sources.tables import load


def beacon_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of beacons that were co-located at a sniffer for at least a minute in total."""
    return contacts.find_contacts(load_fixes(spark, data_dir))


BEACON_CONTACTS_SQL = f"""
WITH {_sql.FIXES}
SELECT a.adv_addr AS adv_a, b.adv_addr AS adv_b, count(*) AS n_meetings,
       count(DISTINCT sniffer_addr) AS n_sniffers,
       epoch_ms(min(t)) AS first_met, epoch_ms(max(t)) AS last_met
FROM fixes a JOIN fixes b USING (sniffer_addr, t)
WHERE a.adv_addr < b.adv_addr GROUP BY ALL HAVING n_meetings >= 6
"""


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group beacons into the connected components of the contact graph."""
    return contacts.contact_groups(load_fixes(spark, data_dir))


def exposure_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how contamination from restricted zones could spread within a day, in time order."""
    return exposure.trace_exposures(
        load_fixes(spark, data_dir), load(spark, data_dir, "sniffers")
    )


def approx_companion_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with near-identical trajectories, e.g. when one person carries another's badge."""
    return companions.find_similar_trajectories(load_fixes(spark, data_dir))
