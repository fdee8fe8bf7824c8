"""Prepare text for training language models: filter, deduplicate, decontaminate, search, pack and store it.

Documents are rows with an integer `doc_id` and a `text` column. Reporting operators read only those two columns;
cleaning operators pass all other columns through, regardless of name. Empty input produces empty output.
Each module documents how it handles nulls, empty texts, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
