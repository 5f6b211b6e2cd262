"""Structured Streaming versions of the catalog jobs, fed by dump files as they land."""
