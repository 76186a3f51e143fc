"""tidecount: keyed counting and time-bucketed archiving of text and event data on Spark.

Functions take and return Spark DataFrames and chain with ``DataFrame.transform``. Python code
that runs inside tasks (pandas functions of windows, per-task setup) is pickled by value, so
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
