"""Price, stock and review tracking for online shops, on Apache Spark."""

__version__ = "0.1.0"
