"""A Bronze / Silver / Gold data lake of taxi meter records on Apache Spark."""

__version__ = "0.1.0"
