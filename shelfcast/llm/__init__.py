"""Preparation of language-model training data: sharding, formatting, filtering, deduplication, packing."""
