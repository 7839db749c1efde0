"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and read
other columns only where documented. Unless stated otherwise:

- null text is treated as empty, and a null `doc_id` sorts last;
- every input row produces an output row, including duplicate rows and duplicate `doc_id` values;
- texts are never truncated, and ties are broken by the smallest id;
- extra columns may have any name, and filtering functions pass them through unchanged;
- empty input produces an empty result with the usual schema.

`tillroll.llm.jobs` applies each operator to a stored table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
