"""Collect yes/no market data on Spark and measure how well prices forecast outcomes."""

__version__ = "0.1.0"
