"""Operators that turn raw text into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and:

- null text is treated as an empty string;
- rows with a null id are ignored and produce no output;
- other columns are never read, regardless of their names, and are passed through unchanged by operators that
  return the documents themselves;
- a text may be of any length that fits in a task's memory, and is never truncated;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
