"""Readers of the landed tables and files, and writers of job outputs."""
