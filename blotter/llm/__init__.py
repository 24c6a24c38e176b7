"""Operators for preparing language-model training text.

Each module holds one operator as a function on DataFrames, plus the small
function that runs it over a folder of Parquet tables.
"""
