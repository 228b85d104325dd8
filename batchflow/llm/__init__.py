"""Preparation of language-model training data: filters, near duplicates, mixing, tokens, archives.

Every operator takes and returns DataFrames.  Nothing else in the library
imports this subpackage.
"""
