"""Shared storage for files, intermediate tables and job state persisted between runs."""
