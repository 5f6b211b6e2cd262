"""Column expressions shared by the jobs: parsing, typing, predicates and rendering."""
