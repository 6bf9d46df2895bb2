"""Factory analytics on Spark: badge presence, batch cycle times and workforce qualification."""

__version__ = "0.2.0"
