"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own general interface, and a thin query over the ``documents`` or ``pages``
table of a data folder.  Nothing else in the package imports this subpackage.
"""
