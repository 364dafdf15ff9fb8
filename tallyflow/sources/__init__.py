"""Scans of text files and parsed record tables, and the text sinks."""
