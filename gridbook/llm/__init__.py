"""Operators for preparing training data: text, pages and embeddings at corpus scale.

Each module holds one operator with its own interface and, at its end, the
query that applies it to a snapshot folder with production settings.
"""
