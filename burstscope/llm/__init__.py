"""Preparing training text for language models: filtering, deduplication, privacy and packing."""
