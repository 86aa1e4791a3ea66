"""Structured Streaming jobs over landing files and the customer change feed."""
