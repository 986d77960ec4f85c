"""Prepare text corpora for training: extract, archive, filter, deduplicate, mix and shard.

Documents have ``doc_id`` and ``text`` columns. Row-level operators return all input columns plus
their result columns, replacing any input column of the same name. Every operator processes texts
in full, without truncation, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
