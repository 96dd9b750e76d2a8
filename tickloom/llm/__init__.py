"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing, mixing and encoding.

Nothing else in the library depends on this package. It is pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
