"""Presence detection from radio signal readings, built on PySpark.

Fixed receivers (*sniffers*) report the signal strength of *beacons*. A *reading* is one such
report, and a *fix* identifies a beacon's nearest sniffer within one short time window.
"""

import sys

from pyspark import cloudpickle

from earshot.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

# Pickle the few Python helpers that run inside tasks by value, so this package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
