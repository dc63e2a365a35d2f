"""Purchasing and engineering reports over the current snapshots."""
