"""Operators that prepare text, pages, embeddings and conversations for language-model training."""
