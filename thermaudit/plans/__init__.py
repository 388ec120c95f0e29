"""End-to-end jobs: each function takes the inspection tables and parameters and
returns a DataFrame (or writes datasets and returns what was written)."""
