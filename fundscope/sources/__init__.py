"""Typed scans, payload parsers, page parsing and sinks."""
