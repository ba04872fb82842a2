"""Transformations from DataFrames to DataFrames. None of them opens a session or knows where its input is stored."""
