"""Structured Streaming jobs: incremental dedupe, windowed counts, cleaning, scoring."""
