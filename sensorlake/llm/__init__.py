"""Operators that prepare a text corpus for training language models.

Each module is one operator; `jobs` applies them to a folder of tables.
Nothing outside this package imports it.
"""
