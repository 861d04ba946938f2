"""Predefined analyses over a data directory that contains the input tables under their default names.

Each takes ``(spark, data_dir)`` and returns its result in long format. Analyses that run a full job write its
tables to a new directory under ``spark.checkpoint.dir``; call the job directly to set the output path.
"""
