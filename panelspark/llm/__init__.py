"""Preparation of text corpora for training language models.

Each module holds one operation on a corpus as a function of DataFrames and,
at its end, the jobs that apply it to the tables of a data folder. Nothing
else in the library imports this package.
"""
