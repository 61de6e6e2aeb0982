"""Operators that turn a table of documents into language-model training data.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing outside this subpackage imports it.
"""
