"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package.
"""

from lakepost.session import register_module_by_value

register_module_by_value(__name__)
