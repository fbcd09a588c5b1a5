"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with a general interface on DataFrames;
``brume.llm.jobs`` applies them to the tables of a folder.
"""
