"""A Spark data lake for daily extracts of supplier quotes, bills of materials and components."""

__version__ = "0.1.0"
