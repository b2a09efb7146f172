"""Preparing text for language-model training: deduplication, filtering,
extraction, search, packing and sharding of large document tables."""
