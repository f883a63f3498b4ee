"""Operators that prepare text, pages and embeddings as language-model training data."""
