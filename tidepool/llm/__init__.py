"""Preparation of text corpora for language-model training.

Scoring, filtering, de-duplication and mixing of documents. Each module
holds one operator on DataFrames; ``jobs`` applies them to a folder of
tables. Nothing else in the library imports this package.
"""
