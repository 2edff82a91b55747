"""Operators that prepare a text corpus for training a language model.

Document operators append their output columns to the input DataFrame. An input column with the same
name as an output column is overwritten; all other columns pass through, regardless of name.
"""
