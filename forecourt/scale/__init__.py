"""DataFrame utilities that preserve parallelism under heavy key skew.

A single placeholder VIN, popular make or unfiltered search can account for a third of all rows.
All results are exact: skewed groups are pre-aggregated or split, never capped or sampled.
"""
