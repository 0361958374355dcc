"""Academic business logic, implemented as DataFrame transformations."""
