"""Text preprocessing for LLM training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame with `doc_id` and `text`, or with `page_id`, `url` and `html`. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
