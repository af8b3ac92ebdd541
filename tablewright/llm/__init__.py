"""Prepare training data for language models: extract, filter, deduplicate, format and pack.

The operators work on any DataFrame, and ``jobs`` applies them to the tables of a corpus. Nothing
else in the library depends on this subpackage.
"""
