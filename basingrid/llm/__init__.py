"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and, at its end, the job that applies it to the
corpus tables in a folder. Nothing outside this package imports it.
"""
