"""Operators that prepare text, vectors and web pages for language-model training.

Each module holds one operator as a function on DataFrames; ``queries`` applies
them to a folder of tables. Nothing outside this package depends on it.
"""
