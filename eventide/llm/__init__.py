"""Operators that turn a corpus of raw documents into training data.

Each module holds one operator: a function from DataFrames to DataFrames, and a query that
applies it to the ``documents`` table of a folder. Nothing else in the library imports this
package.
"""
