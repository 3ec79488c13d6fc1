"""Operators that prepare text corpora for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to the tables of a folder. Document operators take rows with ``doc_id`` and
``text``; other columns are ignored, whatever their names, unless an operator
says that it keeps them.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's code with each task, so executors need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
