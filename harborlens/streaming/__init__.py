"""Structured Streaming: running reports and a continuous load while feed files land."""
