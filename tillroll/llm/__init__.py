"""Operators that prepare documents and conversations as training data for language models."""
