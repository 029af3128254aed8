"""Operators that prepare documents, pages, conversations and embeddings for training language models."""
