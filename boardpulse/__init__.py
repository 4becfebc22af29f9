"""Boardpulse: loading, validation and reporting of forum activity logs on Apache Spark."""

__version__ = "0.1.0"
