"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. :mod:`quaybook.llm.corpus` documents their shared
edge-case handling, and :mod:`quaybook.llm.jobs` runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
