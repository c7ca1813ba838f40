"""Structured Streaming jobs: hire deliveries as they land."""
