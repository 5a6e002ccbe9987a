"""Whole jobs and named reports built from the operators."""
