"""Batch jobs that write folders and tables. Paths, dates and load times are passed as arguments."""
