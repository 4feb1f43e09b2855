"""Spark pipelines that turn CSV exports of used-vehicle listings into clean tables, price models and market reports."""

__version__ = "0.1.0"
