"""Operators that prepare text for training language models.

Each module holds one operator: a function over DataFrames with its own
column parameters, and a thin query function ``(spark, folder)`` that applies
it to the tables of a folder. Operators select and rename the columns they
need, so extra columns of any name do no harm.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that use
# them, so the package need not be installed on every machine.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
