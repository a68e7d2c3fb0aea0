"""Structured Streaming jobs: incremental file loads and continuous aggregates."""
