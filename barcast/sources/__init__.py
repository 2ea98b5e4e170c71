"""Data sources: input tables, file directories, and CSV text parsing."""
