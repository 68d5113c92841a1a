"""Portfolio valuation, performance and market-data quality on Apache Spark."""

from foliomark.session import build_session
from foliomark.settings import Settings
from foliomark.sources.store import Store

__all__ = ["Settings", "Store", "build_session"]
