"""Load, audit, report on and forecast incident records with Apache Spark."""

__version__ = "0.2.0"
