"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame and the names of its input columns. Unless documented otherwise, it
preserves all input rows and columns, including duplicate rows, and appends its output columns, replacing
any input column of the same name. Empty input produces an empty result. Several operators evaluate
their input more than once, so it must be deterministic.

Text is never truncated. A very long text stays in one row, with task time and memory proportional to its length.
"""
