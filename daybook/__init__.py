"""Analytics for published daily schedules, built on Apache Spark.

Incrementally loads dated web pages into an activity table, compares it with a business
calendar, aggregates it into reports and maps activities by title similarity.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so the package does not have
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
