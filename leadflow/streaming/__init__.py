"""Structured Streaming jobs over the change feed and the lead export."""
