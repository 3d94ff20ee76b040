"""Structured Streaming jobs that incrementally update a stored table as files arrive.

Each ``start_*`` function takes a streaming DataFrame and an output directory, which also holds the query's checkpoint.
Restarting with the same directory resumes where the last run stopped. No job uses a watermark, because late-arriving
rows are still valid.
"""
