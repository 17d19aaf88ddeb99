"""Prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators select only the columns they need,
so extra input columns never collide with their internal columns.
"""
