"""Scans of landed tables and of raw instrument, note, glucose and temperature files."""
