"""Payroll under alternative rules, time zones and pay policies."""
