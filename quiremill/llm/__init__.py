"""Operators that turn a text corpus into training data for language models.

The rest of the library doesn't depend on this package. `queries` applies each operator to the tables in a data
directory; the other modules take DataFrames and return DataFrames.
"""
