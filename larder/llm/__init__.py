"""Operators that prepare text for training language models.

Every module holds one operator for DataFrames of texts, web pages or URLs,
and one ready-made job that applies it to a folder of tables. Nothing outside
this package depends on it.
"""
