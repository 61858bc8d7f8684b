"""Pricing reports: outliers, distributions, comparisons and a like-for-like index."""
