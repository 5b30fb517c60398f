"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, vectors or pages: language
identification, exact and near-duplicate removal, repeated passages, address filters,
personal data, scoring, mixing and packing. ``jobs`` applies them to whole stored tables.
"""
