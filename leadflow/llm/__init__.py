"""Preparing text and vectors for language-model training: selection, duplicates, search, mixing and sharding."""
