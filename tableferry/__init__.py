"""Inventory a data catalog and migrate its tables and views to new catalogs with Spark."""

__version__ = "0.1.0"
