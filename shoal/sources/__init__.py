"""Reading, validating and publishing tables."""
