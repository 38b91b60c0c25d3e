"""Whole jobs.  Each ``*_job`` style function takes a session and the folder
of input Parquet tables and returns the job's result DataFrame."""
