"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a corpus folder. Nothing else in the library depends on this
subpackage.
"""
