"""Data quality checks that a capture is complete and valid enough to produce reliable diffs."""
