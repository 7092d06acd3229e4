"""Structured Streaming jobs over the feed and messenger logs."""
