"""Batch and streaming readers for the sales tables and CSV data."""
