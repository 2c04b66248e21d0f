"""Preparing a text corpus for training language models: filters, de-duplication, tokens, shards, search.

Each module holds one operator with its own interface; ``queries`` applies them to stored
tables. Nothing else in the library depends on this package.
"""
