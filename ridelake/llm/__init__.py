"""Operators that turn a table of raw documents into training data.

Each module holds one operator over a ``documents`` table (doc_id, text,
lang, source, n_chars) and the job that applies it to a data folder.
"""
