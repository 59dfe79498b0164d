"""Structured Streaming intake of raw sale lines."""
