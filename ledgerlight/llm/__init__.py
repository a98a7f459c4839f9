"""Operators that prepare text corpora for training language models.

Each module holds one operator.  An operator takes a DataFrame and the names of
its key and text columns and returns only its own columns, so extra columns of
the input never clash with them.  ``queries`` applies the operators to the
``documents``, ``benchmark``, ``labels`` and ``pages`` tables.
"""
