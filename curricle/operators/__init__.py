"""Reusable DataFrame operators: latest-per-key, change capture, intervals, sinks."""
