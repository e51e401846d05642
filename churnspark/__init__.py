"""Customer churn analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` transforms DataFrames, ``sources`` reads and
writes files, and ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy routines that run in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
