"""Change data capture and analytics for e-commerce orders on Apache Spark."""

from orderwake.session import configure, get_session

__all__ = ["configure", "get_session"]
