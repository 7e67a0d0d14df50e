"""Customer risk analytics on payment data, as PySpark DataFrame, MLlib and streaming jobs."""

__version__ = "0.1.0"
