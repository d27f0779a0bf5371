"""Operators that prepare a text corpus for training a language model.

A *documents* table has `doc_id` (long) and `text` columns. All operators handle edge cases the
same way: null text is treated as empty, null ids sort last, texts are never truncated, empty input
produces an empty result, and extra columns may have any name.

Nothing else in the library depends on this package.
"""
