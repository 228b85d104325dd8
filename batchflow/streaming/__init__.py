"""Structured Streaming jobs over the raw zone's arriving lines."""
