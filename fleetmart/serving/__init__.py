"""Dashboard datasets and standard operational queries."""
