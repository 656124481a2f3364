"""Read-only queries: each reads a data folder, composes operators and returns a DataFrame."""
