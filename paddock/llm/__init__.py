"""Operators that prepare a text corpus for training language models.

Each module holds one operator that takes and returns DataFrames;
``paddock.llm.queries`` applies them to a folder of tables.
"""
