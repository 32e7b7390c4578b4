"""Structured Streaming loads of landing folders."""
