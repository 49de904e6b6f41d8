"""orderflow: a Spark-native order ingestion job.

Protobuf orders arrive on a queue; they are deduplicated by message id,
decoded, checked against business rules, appended to a SQL table when valid,
dead-lettered as JSON when not, and exported as sharded CSV files per
event-time window and count-or-delay pane, with late rows dropped. Every step
is a DataFrame function that runs the same on a table or on a stream.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks are shipped by value,
# so executors do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
