"""Starmart builds, maintains and queries a dimensional sales warehouse on Spark."""

__version__ = "0.1.0"
