"""Column-level expressions used by the operators."""
