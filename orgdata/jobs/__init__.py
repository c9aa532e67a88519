"""End-to-end batch jobs that read tables, write results and are safe to rerun."""
