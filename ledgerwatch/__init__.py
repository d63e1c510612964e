"""Data quality, risk monitoring and reporting for a bank's daily batches, built on Spark."""

__version__ = "0.1.0"
