"""Scans of landed inputs and sinks of export output and state."""
