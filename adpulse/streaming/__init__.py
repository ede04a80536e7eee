"""Structured Streaming versions of the loads: feeds read as streams of delivered lines."""
