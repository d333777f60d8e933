"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to tables.
Nothing outside this subpackage imports it.
"""
