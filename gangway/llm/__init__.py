"""Preparing text corpora for language-model training: filtering, deduplication, formatting and tokenisation.

Nothing else in the library depends on this subpackage.
"""
