"""Structured Streaming jobs.

Each job processes the available files in its input table, then updates and returns its output table.
A later run with the same ``output_dir`` resumes from the checkpoint stored there, so scheduled runs
keep the table up to date, and an interruption neither loses nor duplicates rows.
"""
