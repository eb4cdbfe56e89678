"""Loaders for the archive tables and sinks for the exported files."""
