"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with ``doc_id`` and ``text``. Extra columns may have any
name: filters pass them through unchanged, and reports omit them. Nothing else in the library depends on
this subpackage.
"""
