"""Incremental jobs. Each processes the files that have arrived since its last run, then stops.

Rerunning a job with the same `output` resumes it from its checkpoint. Late data is never dropped,
so the results do not depend on arrival order, batch sizes or restarts.
"""
