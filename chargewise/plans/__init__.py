"""Queries and jobs composed from the operators, one function per query."""
