"""Operators that turn a text corpus into training data for language models.

They take DataFrames of documents with `doc_id` and `text` columns, and read only the columns they
specify. Other columns may have any name: reports omit them, and filters pass them through
unchanged. Null text is treated as an empty string, and an empty input produces an empty result.
"""
