"""Queries for estimates, predictions and suggested corrections."""
