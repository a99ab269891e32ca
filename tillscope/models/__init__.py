"""Models fitted with Spark MLlib on per-user tables."""
