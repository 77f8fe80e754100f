"""Text corpus preparation for language model training.

The operators filter, deduplicate, decontaminate, mix, format and shard documents. They use the
library's general helpers, but nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
