"""Structured Streaming jobs over landed records and page requests."""
