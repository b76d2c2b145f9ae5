"""Continuous forms of the reports, as Structured Streaming queries."""
