"""Data quality checks for delivered and loaded data, and cleaned versions of the sources."""
