"""Predefined queries and jobs. Each takes a Spark session and a folder of input tables.

Jobs that write output also take an ``output_dir``; without one they write to a scratch folder that
lasts for the lifetime of the application. The ``sql`` folder contains DuckDB equivalents of the
plans that produce exact results.
"""
