"""Preparation of text corpora for language-model training.

One module per operator. Each takes and returns DataFrames, documents what it
does with nulls, empty and repeated rows, and offers a thin query over the
``documents`` or ``pages`` table of a folder.
"""
