"""Batch jobs, grouped by business area.

A job takes ``(spark, data_dir)`` and returns its report. ``data_dir`` is a landing directory or a warehouse. A job
that modifies tables also takes ``warehouse_dir``, where it commits them; if omitted, the job does a trial run that
writes to the shared directory. The other functions in each job's module implement its DataFrame transformations.
"""
