"""Structured Streaming over the landing folder: each new feed file applied once, in arrival order."""
