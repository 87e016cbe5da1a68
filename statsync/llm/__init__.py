"""Operators that turn a corpus of documents into training data.

Every operator takes and returns DataFrames; Python runs inside tasks on Arrow
batches, or not at all.  `queries` applies each operator to the tables of a folder.
"""
