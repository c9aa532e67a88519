"""Spark ML models trained on and applied to the master data."""
