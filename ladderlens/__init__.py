"""Spark jobs and analyses for the monthly usage statistics of competitive team games."""

__version__ = "0.1.0"
