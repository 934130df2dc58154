"""What changed between snapshots, and what the recorded changes say."""
