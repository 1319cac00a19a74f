"""Spark jobs that build warehouse tables, marts and reports from order and inventory exports."""

__version__ = "0.1.0"
