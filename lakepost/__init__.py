"""Spark jobs that move records between a data lake and message queues."""

__version__ = "0.1.0"
