"""Text corpus preparation for language model training: scoring, deduplication, mixing, encoding.

The rest of the library doesn't depend on this package.
"""
