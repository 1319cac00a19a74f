"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text``, and follows these conventions:

- Null text is treated as empty, and empty input produces an empty result.
- Text is never truncated. Results do not depend on row order or partitioning.
- Rows with the same ``doc_id`` and ``text`` are one document. It counts once in every statistic,
  and all of its rows get the same result. A null ``doc_id`` is treated like any other id.
- Extra columns pass through, but are overwritten by output columns of the same name.

Any exceptions are documented in the operator's docstring.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
