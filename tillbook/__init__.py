"""PySpark sales exports, delivery and reporting for a fleet of point-of-sale tills."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run on executors are serialized with their tasks.
# Executors then don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
