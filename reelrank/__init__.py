"""Movie recommendations on Spark: offline models, nearline scoring and serving tables."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
