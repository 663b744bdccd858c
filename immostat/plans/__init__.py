"""Whole jobs assembled from the operators, and runs of them over a folder of tables."""
