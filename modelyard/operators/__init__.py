"""Operators that transform DataFrames into DataFrames or models. None reads an input table."""
