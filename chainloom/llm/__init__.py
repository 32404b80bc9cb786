"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing outside this package depends on it.
"""
