"""Retail analytics on Spark: data cleaning, reporting, customer and product models, streaming."""

__version__ = "0.1.0"
