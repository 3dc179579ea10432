"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator. It takes and returns DataFrames, and has beside it a
query that reads a stored table and applies the operator to all of it.
"""
