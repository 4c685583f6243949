"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies the operators to the tables of a folder.
"""
