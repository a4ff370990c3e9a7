"""Preparation of language-model training data: deduplication, scoring, counting, mixing, packing, sharding."""
