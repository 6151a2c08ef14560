"""Whole jobs: loading the warehouse, producing the reports, and one job per query."""
