"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, followed by
the report that applies it to whole tables (``documents``, ``pages``, ``benchmark``,
``labels``) in a data folder. Nothing else in the library imports this package.
"""
