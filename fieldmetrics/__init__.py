"""Field-sales, dashboard and temperature-logger analytics on Apache Spark."""

__version__ = "0.1.0"
