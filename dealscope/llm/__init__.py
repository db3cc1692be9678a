"""Preparation of text corpora for training: filtering, deduplication, tokens, shards, search.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the
ready-made jobs over a folder of tables.  A row with a null text counts as an
empty text unless an operator's docstring says otherwise.
"""
