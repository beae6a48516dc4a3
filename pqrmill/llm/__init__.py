"""Operators that prepare text for training language models.

Text operators take a DataFrame with an integer `doc_id` and a string `text`. Nothing else in the
library depends on this package.
"""
