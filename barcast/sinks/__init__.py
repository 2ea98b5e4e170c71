"""Data sinks: versioned tables, run directories and logs, and scratch storage."""
