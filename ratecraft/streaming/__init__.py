"""Streaming jobs: validating forecast files as they arrive."""
