"""Queries for working time, rest periods and staffing."""
