"""Text preprocessing for language-model training: archives, filtering, deduplication, formatting and tokenization.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
