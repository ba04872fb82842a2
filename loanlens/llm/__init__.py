"""Operators that prepare a text corpus for training language models: filtering, deduplication and tokenization.

Each operator takes DataFrames and returns one. Added columns replace input columns of the same name, and all other
columns pass through unless the docstring lists the output columns. ``queries`` runs each operator on a data directory.
"""
