"""Preparation of text and vectors for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to the tables ``documents``, ``labels`` and ``embeddings`` of a folder.
"""
