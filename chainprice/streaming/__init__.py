"""Structured Streaming jobs over the item link feed."""
