"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- Each input row produces one output row, so empty input produces empty output.
- Other columns pass through, including nulls. A result column overwrites an input column of the same name.
- ``doc_id`` may be null or duplicated. Rows with the same ``doc_id`` and ``text`` get the same result.
- Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
