"""Readers and writers for the inputs and stored tables."""
