"""Operators that turn raw documents into language-model training data.

Every operator takes and returns DataFrames. Functions named ``*_from_tables``
run one operator over the whole ``documents`` table of a folder of tables.
"""
