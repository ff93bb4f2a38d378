"""Operators that prepare text and embedding corpora for training language models.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to a folder of tables.
"""
