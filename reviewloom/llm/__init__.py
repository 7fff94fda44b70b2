"""Operators that turn a table of documents into training data for language models.

A document table has ``doc_id`` (long) and ``text`` columns. Unless its docstring says otherwise, every operator

- treats null text as an empty string, and processes text of any length without truncation;
- returns one row per input row, including duplicates and rows with a null id, and no rows for empty input;
- passes all other columns through regardless of name, type or null values, except that an output column overwrites
  an input column of the same name;
- updates ``n_chars``, if present, when it modifies the text.
"""
