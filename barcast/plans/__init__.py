"""The batch jobs.

A job takes a session and ``data_dir``, the folder of input tables, and returns a DataFrame. Jobs that store
something also take ``out_dir``: give several jobs the same one and they build on each other's tables; give
none and the job writes to a new folder in the shared scratch space. Jobs with a ``run_id`` keep their tables
and their log under it, and given the id of a stopped run they carry on where it ended.
"""
