"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
them to a folder of tables.  All operators read whole texts and every row.
"""
