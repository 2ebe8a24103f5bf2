"""Text and embedding preparation for LLM training: scoring, filtering, deduplication, mixing and packing.

Nothing else in the library imports this package.
"""
