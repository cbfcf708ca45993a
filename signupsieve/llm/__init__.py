"""Prepare text corpora for language model training.

The operators take DataFrames of documents (an integer ``doc_id`` and a ``text``) or of web pages
(an integer ``page_id``, ``url`` and ``html``). Unless its docstring says otherwise, an operator

- processes every text without truncation and treats null text as an empty string;
- returns one output row per input row, so duplicate rows get identical results;
- preserves all other columns, except that output columns overwrite those of the same name;
- returns an empty DataFrame with the usual output schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
