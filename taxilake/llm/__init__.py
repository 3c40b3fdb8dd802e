"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function over DataFrames, and a thin query
that applies it to a table of a data folder. Nothing outside this package
depends on it.
"""
