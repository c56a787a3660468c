"""Operators of a training-data pipeline over a table of documents.

Every operator takes DataFrames and returns DataFrames. Inputs are narrowed to
the columns an operator needs before anything is added, so further columns of
the input never clash with an operator's own. Unless an operator says
otherwise, a null text counts as the empty text.
"""
