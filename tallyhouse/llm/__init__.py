"""Operators that turn a raw corpus into training data for language models.

Document operators take a DataFrame with `doc_id` and `text`. They process the full text and ignore
columns that they do not reference. Nothing outside this package depends on it.
"""
