"""Preparing text for training language models: archives, extraction, quality, duplicates, tokens, packing."""
