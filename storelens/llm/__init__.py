"""Preparing text for language-model training: searches, filters, duplicate
removal, sharding, packing and token files."""
