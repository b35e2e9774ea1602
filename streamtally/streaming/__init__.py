"""Structured Streaming jobs: window mode, batch mode and the purchase stream."""
