"""Streaming jobs: bars, vendor responses and stories as they arrive."""
