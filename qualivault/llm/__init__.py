"""Operators for preparing language-model training data.

Each module holds one operator on a table of documents, vectors or pages.
All of them read and return DataFrames, work on whole texts, and keep every
input row accounted for.
"""
