"""Structured Streaming jobs over landing files and request streams."""
