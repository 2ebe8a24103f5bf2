"""Profiling, cleaning and summaries of product listings collected from sellers."""
