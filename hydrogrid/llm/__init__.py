"""Operators that prepare text, web pages and vectors as training data for language models.

Each module holds one operator on DataFrames. :mod:`hydrogrid.llm.queries` applies them
to whole tables of a folder.
"""
