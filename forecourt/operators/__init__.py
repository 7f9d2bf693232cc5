"""Listing jobs, implemented as DataFrame transformations."""
