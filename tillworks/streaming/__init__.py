"""Structured Streaming jobs that incrementally update cleaned data and reports as files arrive."""
