"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or chat
turns; ``queries`` applies them to the tables of a folder. Operators read only
the columns they are told to read and return their own columns next to the
document id, so any further columns of the input never clash with them.
"""
