"""Operators that prepare a corpus of documents for training language models.

A document is a row with a ``doc_id`` and a ``text``. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
