"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and beside it the
ready-made job over a folder of tables. Nothing else in the library imports
this subpackage.
"""
