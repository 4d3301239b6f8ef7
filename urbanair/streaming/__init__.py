"""Structured Streaming jobs: archive, word counts, daily traffic and live scoring."""
