"""Operators over DataFrames: aggregation, ranking, indexing, sketches,
graph algorithms and models."""
