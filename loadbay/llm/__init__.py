"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

Each operator takes DataFrames and the names of its input columns. All other columns are ignored, so they cannot
collide with the operator's internal column names. See ``README.md`` in this package for the list of operators.
"""
