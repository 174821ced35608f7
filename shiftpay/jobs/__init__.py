"""Batch jobs that write results or maintain tables across runs. All paths are passed as arguments."""
