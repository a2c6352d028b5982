"""Text corpus preparation for language model training: labelling, filtering, deduplication, mixing and archiving.

Nothing else in the library depends on this package.
"""
