"""Operators for preparing language-model training data: deduplication, filtering,
text extraction, tokenisation, packing and sharding."""
