"""DNS and domain-name analytics for abuse hunting, on Apache Spark."""

__version__ = "0.1.0"
