"""Operators that turn a raw text corpus into language-model training data.

Every operator takes and returns DataFrames, keeps all other columns, works on
whole texts and treats a null text as an empty one. ``queries`` applies each
operator to the tables of a data folder.
"""
