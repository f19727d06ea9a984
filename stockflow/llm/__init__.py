"""Operators that prepare text for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame with named
columns and documented parameters. ``queries`` applies them to the tables of a data
folder. Nothing outside this package depends on it.
"""
