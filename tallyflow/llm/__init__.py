"""Operators for preparing text corpora to train language models.

Nothing else in the library imports this package.
"""
