"""Readers for input tables, trip files and archives, the station feed and zone maps."""
