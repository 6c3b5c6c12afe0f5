"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and reads only the columns listed in its docstring, so extra columns
may have any name. Rows of ``documents`` are never assumed to be unique: a duplicate row counts as
another occurrence of its text and gets its own output row.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
