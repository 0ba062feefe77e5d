"""Metric queries and jobs over the service tables."""
