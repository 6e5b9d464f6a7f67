"""Prepare a text corpus for training language models: filter, deduplicate, score and tokenize it.

Nothing else in the library imports this package. Its functions travel to the executors with each
job, so it need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
