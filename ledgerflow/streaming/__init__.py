"""Structured Streaming jobs: extraction as files land, and live dashboard counts."""

__all__ = [
           ]
