"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- every row is treated as a document, including duplicate rows and rows with a null or duplicate id;
- null text is treated as an empty string, and text is never truncated;
- other columns are ignored or passed through unchanged, and an output column overwrites an input column of that name;
- empty input produces an empty result with the usual schema.
"""
