"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise, null
text is treated as an empty string, duplicate rows are treated as separate documents, empty input
produces empty output, and an output column overwrites an input column of the same name.
"""
