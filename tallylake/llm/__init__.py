"""Operators that turn a raw text corpus into training data for language models.

They read tables with ``doc_id`` and ``text`` columns. Each module documents its algorithm, and each
operator documents how it handles nulls, duplicate rows and other edge cases. Empty input always
produces an empty result. Nothing else in the library depends on this package.
"""
