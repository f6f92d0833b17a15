"""Operators that turn raw text, pages, chats and vectors into training data.

Each module holds one operator on DataFrames; ``queries`` applies them to the
standard tables.  Nothing outside this package imports it.
"""
