"""Preparation of text corpora and embeddings for training language models.

Nothing else in the library imports this package. The operators work on DataFrames with ``doc_id``
and ``text``; :mod:`flightmart.llm.queries` applies each of them to the tables in a data folder.
"""
