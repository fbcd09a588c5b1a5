"""Readers and writers: registry, landing zone, staging, lake, serving, fetch."""
