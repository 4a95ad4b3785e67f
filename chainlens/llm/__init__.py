"""Preparing training text: cleaning, near-duplicates, mixing, sharding, scoring, chat.

Each module holds one operator, a function from DataFrames to DataFrames. ``jobs``
runs them over a folder of tables. Input columns that an operator does not name pass
through; where an operator adds a column whose name the input already has, the
added one replaces it.
"""
