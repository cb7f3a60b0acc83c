"""Operators that prepare text corpora for language-model training.

Each operator works on a DataFrame of documents and returns a DataFrame. The
module ``jobs`` holds the jobs over a folder of tables.
"""
