"""Readers and writers for source tables, CSV files, stored tables and scratch space."""
