"""Rooftally: Spark pipelines that turn captured property-portal pages into listings, homes and market statistics."""

__version__ = "0.1.0"
