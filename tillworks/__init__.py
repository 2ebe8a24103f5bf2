"""Cleaning, loading, validation and sales reporting for shop data on Apache Spark."""

__version__ = "0.1.0"
