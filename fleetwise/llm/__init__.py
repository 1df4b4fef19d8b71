"""Preparing text corpora for language-model training.

Each module is one step over Spark DataFrames: main text of web pages, URL
rules, web archives, quality rules, near-duplicates, benchmark leaks, personal
data, tool calls of chats, token files and packed sequences.  ``queries``
applies each to the tables of a source folder.

Shared conventions: an operator reads only the columns it is told to, so any
other column, whatever its name, does no harm; every input row gives its result
even if rows or ids repeat; and a null text counts as an empty one.
"""
