"""Event analytics for an ad-supported video service, using PySpark and Structured Streaming."""

__version__ = "0.1.0"
