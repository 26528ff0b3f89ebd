"""Training-data operators: tokenizing, extraction, deduplication, mixing, search.

Nothing else in the package imports this subpackage.
"""
