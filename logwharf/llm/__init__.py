"""Operators that prepare a text corpus for training: filter, deduplicate, mix and tokenize.

They expect DataFrames with standard column names (``doc_id``, ``text``, ``lang``, ``source``) and return every input
row with output columns added. An output column overwrites an input column of the same name; all others pass through.
"""
