"""changeline: Spark jobs that turn a wiki change-event feed into analytics tables.

The library relays captured server-sent-event feeds through a freshness gate,
lands the change topic as day-partitioned Parquet, rolls landed days up into a
partitioned rollup table, loads staff CSV exports and archives JSON responses.
Every job is a DataFrame, SQL or Structured Streaming plan; paths, topics and
days are parameters.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (the cursor fold, streaming
# state functions) are shipped by value, so executors need no installed copy
# of this package; `--py-files` works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
