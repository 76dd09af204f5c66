"""Readers of the landed inputs and of the stored tables."""
