"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents or web pages; the
rest of the library does not depend on this package.
"""
