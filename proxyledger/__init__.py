"""Load web-proxy access logs into a star-schema warehouse on Spark, and report on them."""

__version__ = "0.2.0"
