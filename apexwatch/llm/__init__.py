"""Prepare crawled pages and text as training data for language models.

Nothing else in the library depends on this package.
"""

from apexwatch.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
