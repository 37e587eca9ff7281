"""Preparing text corpora for language-model training: deduplication, filtering, mixing, sharding and packing.

Operators take DataFrames and parameters; ``jobs`` runs each of them over a
folder of stored tables.  Nothing else in the library imports this package.
"""
