"""Spark jobs that load, validate and analyse docked bike-share and city weather data."""

__version__ = "0.2.0"
