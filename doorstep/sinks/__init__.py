"""Sinks: atomically updated tables and the loads that maintain them."""
