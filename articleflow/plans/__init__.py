"""Batch jobs that compose operators and persist the results to caller-specified locations."""
