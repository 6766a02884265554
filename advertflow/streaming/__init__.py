"""Structured Streaming versions of the advert jobs and their change log."""
