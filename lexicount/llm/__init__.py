"""Preparation of training text: deduplication, filtering, tokenising, packing, search."""
