"""Structured Streaming ingestion and tallies."""
