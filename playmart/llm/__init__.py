"""Operators that prepare a text corpus for training language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions; ``jobs`` applies
them to the tables of a corpus folder. Only this package needs numpy and pandas on the
executors.
"""
