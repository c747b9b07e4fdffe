"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- A null ``doc_id`` sorts last. Rows with the same id but different text are distinct documents, ordered by
  ``text_hash``. Rows with the same id and text are duplicates of a single document.
- Columns an operator does not read may have any name. Any that share a name with an output column are overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
