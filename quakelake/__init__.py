"""Load, maintain and analyse seismic event feeds on Apache Spark."""

__version__ = "0.1.0"
