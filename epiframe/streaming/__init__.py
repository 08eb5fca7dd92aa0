"""Structured Streaming: keep the stored tables current from landed files."""
