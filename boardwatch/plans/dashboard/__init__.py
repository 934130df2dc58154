"""Aggregations for the dashboard."""
