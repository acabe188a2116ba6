"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, vectors or pages
and, at its end, the job that applies it to a stored table. A documents table
has the columns ``doc_id, text, lang, source, n_chars``.
"""
