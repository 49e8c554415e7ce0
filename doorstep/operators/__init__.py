"""Reusable DataFrame operators, independent of the service's tables and exact under data skew."""
