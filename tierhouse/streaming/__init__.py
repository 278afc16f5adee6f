"""Streaming loads from file sources. Each resumes from its checkpoint with exactly-once semantics."""
