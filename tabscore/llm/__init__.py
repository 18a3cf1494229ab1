"""Operators and queries that prepare large text corpora for language-model training."""
