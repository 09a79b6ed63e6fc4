"""Structured Streaming jobs of the trade pipeline."""
