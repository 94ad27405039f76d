"""Queries and jobs over a data directory, built from the operators."""
