"""Structured Streaming form of the export."""
