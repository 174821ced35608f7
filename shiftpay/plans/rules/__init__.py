"""Queries for each stage of the payroll pipeline, from the timesheet table to the report."""
