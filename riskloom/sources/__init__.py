"""Table I/O and the shared directory for intermediate results."""
