"""Operators that prepare text corpora for training language models.

Each module holds one operator on a ``documents``-like DataFrame
(``doc_id``, ``text``, ``lang``, ``source``, ...) or on embeddings;
``jobs`` runs them over the tables of a folder.
"""
