"""Readers and writers for raw inputs and published tables."""
