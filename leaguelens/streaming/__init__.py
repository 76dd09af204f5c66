"""Structured Streaming jobs over the landing folder of league payloads."""
