"""Readers for input data and writers for tables and results."""
