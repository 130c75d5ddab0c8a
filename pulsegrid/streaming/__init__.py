"""Structured Streaming jobs: the cold path, the hot view refresh and the dual-path runner."""
