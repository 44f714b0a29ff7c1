"""Bike-share trip analytics on Spark: ingestion, station profiles, rankings and reports."""

__version__ = "0.1.0"
