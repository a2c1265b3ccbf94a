"""Readers for input tables, uploads and saved models, and storage for job outputs."""
