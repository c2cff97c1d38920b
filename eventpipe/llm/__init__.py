"""Operators that prepare text, web pages and vectors for training large language models."""
