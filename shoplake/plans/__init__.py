"""Runnable jobs: each reads the source tables from a folder, runs one data
job as a Spark plan and returns its result (reading back what it wrote where
the job's output is a table)."""
