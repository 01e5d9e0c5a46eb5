"""A restaurant-listings warehouse on PySpark: ingest, star schema, audits, reports and exports."""

__version__ = "0.1.0"
