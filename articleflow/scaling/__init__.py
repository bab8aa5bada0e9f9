"""Utilities for running jobs safely at scale: size checks, skew handling and durable scratch tables."""
