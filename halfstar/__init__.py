"""Movie rating analytics and rating prediction on Apache Spark."""

__version__ = "0.1.0"
