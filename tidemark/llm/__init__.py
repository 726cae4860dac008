"""Corpus preparation for language-model training data.

Operators over tables of documents, web pages and vectors: classifiers,
deduplication, contamination checks, text extraction, source mixing and exact
nearest-neighbour search. ``jobs`` runs each of them over a folder of tables.
"""
