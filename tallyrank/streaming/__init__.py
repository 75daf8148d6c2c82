"""Structured Streaming versions of the jobs.

Every ``start_*`` function returns its running queries. Checkpoints are stored in the output
directory, so a job restarted on the same output resumes without data loss or duplicates.
With an ``interval`` such as ``"1 minute"``, a job runs until stopped; without one, it processes the
available data and terminates. No watermarks are set, so late data is never dropped.
"""
