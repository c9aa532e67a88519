"""Staff and organisation business logic, implemented as DataFrame transformations."""
