"""Parse, validate and rank population counts with PySpark."""

__version__ = "0.2.0"
