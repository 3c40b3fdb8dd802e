"""Structured Streaming jobs that keep staged trips and the daily report current."""
