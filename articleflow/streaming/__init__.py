"""Structured Streaming jobs.

Each job takes streaming DataFrames, an output location and a checkpoint location, and returns the
started query. With a trigger interval in ``every``, such as ``"1 minute"``, it keeps running; otherwise
it processes the available data and stops. Restarting with the same checkpoint resumes where it left off.
"""
