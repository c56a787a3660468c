"""Structured Streaming jobs over landed responses."""

__all__ = []
