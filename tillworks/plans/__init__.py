"""Restartable end-to-end jobs that write files and tables."""
