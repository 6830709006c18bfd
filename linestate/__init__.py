"""Warehouse loads and analytics for the START, ON and STOP events of production lines."""

__version__ = "0.1.0"
