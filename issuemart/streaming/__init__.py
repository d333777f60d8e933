"""Structured Streaming jobs over landed files and the audit feed."""
