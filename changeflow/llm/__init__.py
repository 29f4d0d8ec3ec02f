"""Operators that turn a raw text corpus into training data.

Documents are DataFrames with a long `doc_id` and a string `text`. All operators handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated.
* Row-wise operators preserve all rows and columns, including duplicate rows and null IDs. An input column with the
  same name as an output column is overwritten.
* Cross-row operators return only their output columns. They drop rows with a null ID and deduplicate by ID,
  keeping the row with the maximum value.
* Empty input produces an empty result with the usual schema.
"""
