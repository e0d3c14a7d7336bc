"""Operators that prepare a corpus for training language models.

A document table has an integer `doc_id` column and a string `text` column. Operators that add columns overwrite
existing columns of the same name and pass the rest through. Unless an operator documents otherwise, words are
delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.

Nothing else in the library depends on this package.
"""
