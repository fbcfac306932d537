"""Operators for preparing text corpora and web pages as training data."""
