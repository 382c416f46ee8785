"""Operators that prepare text, page and vector corpora for language-model training.

Each module holds one operator as functions over DataFrames; ``queries``
applies the operators to the tables ``documents``, ``pages`` and
``embeddings`` of a data folder.
"""
