"""Preparing text for language models: tokenizing, deduplication, filtering, scoring and packing.

Every operator takes a DataFrame and returns one; ``jobs`` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
