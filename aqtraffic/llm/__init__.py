"""Operators that turn raw text into training data for language models.

Each module holds one operator with its own general interface, and the job that applies it to a
whole table. Nothing else in the library depends on this package.
"""
