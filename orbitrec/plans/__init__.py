"""Whole jobs over a folder of input tables, composed from the operators."""
