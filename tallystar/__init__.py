"""Work-tracking analytics on Spark: a star schema of planned and logged hours, and its supporting jobs."""

__version__ = "0.1.0"
