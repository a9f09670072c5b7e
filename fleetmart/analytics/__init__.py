"""Analyses of how stations behave over time."""
