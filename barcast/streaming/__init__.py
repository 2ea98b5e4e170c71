"""Structured Streaming jobs.

These take the same arguments as the batch jobs, plus two more. By default a job processes all available
files, stops, and returns its table; with ``continuous=True`` it polls for new files every ten seconds until
stopped. ``files_per_batch`` limits the micro-batch size. When restarted with the same ``out_dir``,
a job resumes where it left off.

State between batches is stored in tables rather than keyed operator state, which would cause skew by routing all
rows of the busiest symbol to one task. Each batch appends only its changes, and tables are compacted automatically.
"""
