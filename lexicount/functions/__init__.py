"""Column expressions: tokenising, cleaning, ordering and path tests."""
