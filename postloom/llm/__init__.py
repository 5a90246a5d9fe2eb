"""Prepare a corpus for training language models: extract, filter, deduplicate, encode and shard.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- each input row produces one output row, including duplicates, and empty input gives empty output;
- other columns pass through, but an output column overwrites an input column of the same name;
- filters return exactly the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
