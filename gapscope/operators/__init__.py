"""Reusable DataFrame transformations. Reading and writing named tables is left to the jobs in ``plans``."""
