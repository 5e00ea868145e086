"""Structured Streaming jobs.

Each job takes a checkpoint location and resumes from it. By default it processes all available input and returns.
Set `every` to a trigger interval, such as "1 minute", to keep it running. Late data is never dropped.
"""
