"""Daily reporting and analytics for a live-streaming service, on Apache Spark."""

from showtally.settings import Settings
from showtally.sources.inputs import Sources

__all__ = ["Settings", "Sources"]
