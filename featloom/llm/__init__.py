"""Operators that prepare a text corpus for language-model training.

They read the columns ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented. Other columns are
ignored regardless of name, or passed through unchanged by operators that return documents. A word is a run of
characters other than ASCII whitespace. An empty table produces an empty result.
"""
