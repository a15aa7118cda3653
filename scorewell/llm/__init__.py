"""Preparing text corpora for language-model training: cleaning, dedup, privacy, mixing, packing.

Every operator takes and returns DataFrames and works on whole texts and whole tables. Column names
are arguments with defaults for a table ``documents(doc_id, text, lang, source, n_chars)``; other
columns are ignored. A null text counts as an empty one.
"""
