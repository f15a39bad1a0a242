"""Whole jobs that compose operators, read inputs and write outputs."""
