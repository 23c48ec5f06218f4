"""Operators that prepare text and vectors for training language models.

Each module holds one operator; :mod:`civitas.llm.queries` applies them to a folder of
tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
