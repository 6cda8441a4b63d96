"""Kerbside: a PySpark medallion warehouse (bronze, silver, gold) for taxi trip and weather data."""

__version__ = "0.1.0"
