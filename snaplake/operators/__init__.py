"""Domain-independent DataFrame operators. All are skew-resistant: none sends a hot key to a single task."""
