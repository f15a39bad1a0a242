"""Readers and writers for the package's inputs and outputs."""
