"""Corpus preparation for language-model training.

Operators on tables of documents, raw pages and embedding vectors: packing,
web archives, line, near-duplicate and repeated-passage removal, toxicity and
quality scoring, tokenization and exact vector search.  Every operator takes
and returns DataFrames; ``queries`` applies each to a folder of tables.
"""
