"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its code is pickled by value, so executors
need NumPy, PyArrow and ``tokenizers``, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
