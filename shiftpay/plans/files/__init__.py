"""Queries over delivered CSV files."""
