"""Structured Streaming jobs over live position feeds and raw-export deliveries."""
