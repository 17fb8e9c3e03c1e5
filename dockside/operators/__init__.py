"""Transformations from DataFrames to DataFrames. The caller owns the session, the inputs and the outputs."""
