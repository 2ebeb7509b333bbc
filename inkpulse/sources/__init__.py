"""Readers and writers: raw tables, the event store, campaigns and model tables."""
