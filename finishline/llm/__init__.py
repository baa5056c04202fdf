"""Text corpus preprocessing for language model training.

Each operator has its own module, and ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
