"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` columns and ignores columns it does not reference.
Nothing else in the library depends on this package.
"""
