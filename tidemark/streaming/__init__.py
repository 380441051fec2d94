"""Structured Streaming jobs: sync serving, log views and ingest as data arrives."""
