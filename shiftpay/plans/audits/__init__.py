"""Audit queries for timesheet claims and identities."""
