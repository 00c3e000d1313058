"""Operators that prepare text for training language models.

The rest of the library doesn't depend on this package. Each operator takes DataFrames and returns
a DataFrame; ``queries`` applies the operators to a directory of tables.
"""
