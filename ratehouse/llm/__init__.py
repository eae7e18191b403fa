"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns, treats null text
as an empty string, and returns one row per input row, including duplicates and rows with null ids. When extra input
columns are passed through, an output column overwrites any input column with the same name.
"""
