"""Preparing text corpora for training language models: cleaning, deduplication, mixing, tokens and packing.

Each module holds one operator that takes and returns DataFrames, and the query that
applies it to the ``documents``, ``pages`` or ``embeddings`` table of a folder.
"""
