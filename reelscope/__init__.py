"""Profile, clean, rank and incrementally update a crawled movie catalog on Apache Spark."""

__version__ = "0.1.0"
