"""Readers: corpus line tables, text files and word-count files."""
