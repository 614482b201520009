"""Spark jobs that load, update and analyse police incident reports."""

__version__ = "0.1.0"
