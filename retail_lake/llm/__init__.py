"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents and states in its
docstring what it does with missing, empty and repeated rows.  ``jobs`` runs the
operations on a folder of tables.
"""
