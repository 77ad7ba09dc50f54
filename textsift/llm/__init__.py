"""Operators that turn raw documents and web pages into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder of tables.
"""
