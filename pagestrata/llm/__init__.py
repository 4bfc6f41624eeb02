"""Transformations that prepare a text corpus for language model training.

Each module implements one DataFrame transformation; ``jobs`` applies them to a directory of
tables. Nothing outside this package depends on it.
"""
