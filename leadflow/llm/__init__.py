"""Corpus preparation for language-model training data.

Each module holds one operator on DataFrames of documents, pages or vectors;
``queries`` applies them to the tables of a folder.  Nothing else in the
library depends on this subpackage.

Functions of this subpackage that run inside tasks are sent with the tasks,
so executors need not have the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
