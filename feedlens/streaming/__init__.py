"""Structured Streaming versions of the jobs: windowed state, archive, producer."""
