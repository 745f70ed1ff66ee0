"""Feature engineering and revenue regression for film tables, on PySpark."""

__version__ = "0.1.0"
