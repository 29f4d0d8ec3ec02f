"""Change data capture (CDC) on Spark: read change feeds, merge or export them, and track progress."""

__version__ = "0.1.0"
