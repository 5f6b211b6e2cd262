"""Reading the landed dump tables, raw dump files and the catalog; writing sinks."""
