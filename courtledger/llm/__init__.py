"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, an operator
preserves all input rows and columns and appends its output columns. An input column with the same
name as an output column is overwritten; no other name collisions are possible. Empty input
produces an empty result.
"""
