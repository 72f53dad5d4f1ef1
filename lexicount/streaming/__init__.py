"""Structured Streaming jobs: running word counts and count-file upserts."""
