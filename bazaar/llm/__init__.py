"""Operators that prepare text corpora for language-model training.

Each module holds one operator on tables of documents, pages or vectors;
``jobs`` applies them to the tables of a folder.  Nothing outside this
subpackage imports it.
"""
