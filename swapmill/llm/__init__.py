"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise, each takes a DataFrame with an integer ``doc_id`` column and a ``text``
column. Other columns are ignored or passed through, regardless of their names. Nothing else in the
library depends on this package.
"""
