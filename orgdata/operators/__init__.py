"""Generic DataFrame operators, independent of the staff data model."""
