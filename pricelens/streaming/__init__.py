"""Structured Streaming jobs that keep staging, the scorecard and a mart current."""
