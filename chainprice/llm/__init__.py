"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` runs them over stored
tables. Nothing else in the library depends on this package.
"""
