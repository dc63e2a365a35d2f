"""History derived from the daily snapshots: master tables, versioned records and change logs."""
