"""Batch entry points: each takes a session, the locations it reads and those it writes."""
