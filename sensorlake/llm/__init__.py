"""Operators that prepare text corpora for training language models.

Functions of this package that run inside Spark tasks travel with the job, so executors need the
libraries they use (numpy, pandas, pyarrow, xxhash, tokenizers) but not the package itself.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
