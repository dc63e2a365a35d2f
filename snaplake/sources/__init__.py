"""Readers and writers for data outside the lake: CSV extracts, staged loads and archives."""
