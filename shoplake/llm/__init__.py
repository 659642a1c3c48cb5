"""Preparing text corpora for language-model training.

Operators take DataFrames with an integer `doc_id` and a `text` column (names
can be changed) and return DataFrames; `queries` applies them to the tables of
a folder with production parameters.
"""
