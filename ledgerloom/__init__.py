"""PySpark pipelines that build clean tables from company statements, prices and sector listings."""

__version__ = "0.1.0"
