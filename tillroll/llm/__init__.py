"""Operators that prepare a text corpus for training a language model.

All document operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases
consistently (see ``corpus.documents``):

- rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` count as one document;
- null text is treated as an empty string, and long text is never truncated;
- all other columns are ignored, regardless of name;
- empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
