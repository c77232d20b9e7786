"""Operators that prepare training data for language models.

Text operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``.
Other columns are ignored regardless of name, except that filters pass them through. Null text is
treated as empty. A word is a run of characters other than ASCII whitespace.

Nothing outside this package imports it. Its functions are pickled by value, so executors need the
third-party libraries but not the package itself. For this reason, its modules import individual
names from each other and never a whole module, which would be serialized with all of its imports.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
