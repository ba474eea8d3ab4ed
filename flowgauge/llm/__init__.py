"""Operators that turn crawled pages into training data for language models.

A corpus is a DataFrame with the columns `doc_id` and `text`; see `common.documents` for how nulls,
duplicates and other edge cases are handled. Nothing else in the library depends on this package.
"""

from flowgauge.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
