"""Structured Streaming ingestion of delivered booking files."""
