"""Table operators composed from DataFrame built-ins."""
