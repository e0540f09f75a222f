"""Continuous posting with Structured Streaming."""
