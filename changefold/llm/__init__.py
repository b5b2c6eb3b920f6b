"""Operators that turn a crawl into training data: extract, clean, deduplicate, filter and mix.

Documents are DataFrames with a BIGINT ``doc_id`` and a ``text``; pages have a ``page_id``, a
``url`` and an ``html``. Additional columns may have any name and are either ignored or passed
through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need numpy, pyarrow and xxhash installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
