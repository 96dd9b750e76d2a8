"""NumPy steps that run inside tasks, each on one bounded piece of the data.

They import nothing else from the library and travel with the task, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
