"""Structured Streaming jobs that process input files as they arrive.

Each job has two entry points: one builds a ``StreamJob`` that can be started with any trigger, and
the other processes all available files and returns the resulting table. When rerun with the same
output directory, a job resumes from its checkpoint. Results never depend on arrival order or
micro-batch boundaries.
"""
