"""Train, register and serve a wine-quality model on Spark, for tables and event streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run inside tasks are serialized with their closures.
# Executors then need only numpy, pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
