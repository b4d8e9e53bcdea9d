"""Corpus preparation for LLM training: filtering, deduplication, data mixing and tokenisation.

The operators take DataFrames of documents with an integer ``doc_id`` and a string ``text``. Most
return their input with columns added, overwriting any existing column of the same name and
passing all others through. The rest of the library does not depend on this package.
"""
