"""Spark jobs for staff and organisation master data."""

from orgdata.settings import Settings
from orgdata.sources.tables import Tables

__all__ = ["Settings", "Tables"]
