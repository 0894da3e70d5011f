"""Structured Streaming jobs: serving requests, admitting engagements and PaC per closed day."""
