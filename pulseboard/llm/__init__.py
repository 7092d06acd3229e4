"""Preparing training data for language models: deduplication, filtering, tokens and packing."""
