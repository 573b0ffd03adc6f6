"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrame and column
names in, DataFrame out); `queries` applies them to the stored tables.
"""
