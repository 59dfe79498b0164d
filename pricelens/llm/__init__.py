"""Operators that turn raw text into training data for language models.

Every module holds one operator over DataFrames plus the thin job that
applies it to a stored table.  Nothing outside this package depends on it.
"""
