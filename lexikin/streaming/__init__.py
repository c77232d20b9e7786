"""Structured Streaming jobs for incoming corpus lines, requests, vectors and predictions."""
