"""Readers for tables, databases, query files and delivered documents."""
