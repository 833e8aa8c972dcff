"""Load, validate, update and report on employee pay data with PySpark."""

__version__ = "0.1.0"
