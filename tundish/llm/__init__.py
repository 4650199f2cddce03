"""Operators that prepare a text corpus for language model training.

Except for :mod:`~tundish.llm.chat`, all take a DataFrame with an integer ``doc_id`` and a ``text``
column, and handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated.
* Other columns are ignored, regardless of their names or contents.
* Rows with a null ``doc_id`` are dropped.
* Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
