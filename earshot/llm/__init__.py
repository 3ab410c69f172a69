"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Operators that annotate documents add columns,
overwriting any existing column with the same name; all other columns pass through unchanged.
Nothing else in the library depends on this subpackage.
"""
