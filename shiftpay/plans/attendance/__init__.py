"""Attendance queries over the roster and clock punches."""
