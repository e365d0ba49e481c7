"""Structured Streaming forms of the activity and lineage jobs."""
