"""A Spark data lake and analytics library for American-football play-by-play data."""

__version__ = "0.1.0"
