"""Data sources and sinks: input tables, stored tables and scratch space."""
