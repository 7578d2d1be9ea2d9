"""Spark ETL and reporting for a dimensional warehouse built from retailers' sales workbooks."""

__version__ = "0.1.0"
