"""Structured Streaming versions of the landing, cleaning and statistics jobs.

Every stream keeps its progress in a checkpoint folder, so stopping and
starting it again with the same folder neither loses nor repeats input.
"""
