"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes DataFrames and returns DataFrames; the functions that take
``(spark, folder)`` run one operator over a whole table of a folder.  Nothing else
in the package imports this one.
"""
