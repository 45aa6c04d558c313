"""Structured Streaming jobs. Each accepts any streaming DataFrame and stores its state in a workspace."""
