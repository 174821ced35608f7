"""Reports and audits. Each takes DataFrames, usually shifts, and returns a DataFrame."""
