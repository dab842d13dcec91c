"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to the tables of a folder.  Nothing else in the library imports
this subpackage.
"""
