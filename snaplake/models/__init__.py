"""Models fitted to the current snapshots. State that grows with the data, such as per-id effects, is kept in tables."""
