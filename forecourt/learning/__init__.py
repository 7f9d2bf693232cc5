"""Machine learning models trained on the listings.

Where possible, rows are pre-aggregated to counts or sums in Spark. Scoring uses SQL expressions or
joins, so it needs no Python workers. Supervised models are trained only on data before a cutoff.
"""
