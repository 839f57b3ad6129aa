"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents or vectors; ``jobs`` applies
them to the tables of a data folder. Nothing else in the library imports this package.
"""
