"""visitwise: patient profiles from outpatient appointment history, as Spark jobs.

Start with :mod:`visitwise.jobs` (one function per result, taking a Spark
session and a source location) or ``python -m visitwise --help``.  Business
rules live in :mod:`visitwise.config`.
"""
