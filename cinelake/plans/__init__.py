"""End-to-end jobs: each takes DataFrames (or a lake folder) and returns a DataFrame."""
