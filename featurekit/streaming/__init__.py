"""Structured Streaming jobs that keep the loan tables current."""
