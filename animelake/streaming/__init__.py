"""Structured Streaming jobs that keep the catalog tables current as input arrives."""
