"""Sinks that write results as tables and as CSV, JSON, XML and HTML documents."""
