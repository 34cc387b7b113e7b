"""Broker connectors, backed by a Spark data source or a Python client that runs inside tasks."""
