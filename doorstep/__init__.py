"""Spark jobs for a home-visit service: GPS tracks, visit history, members and tickets."""

__version__ = "0.1.0"
