"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`, and ignores all other
columns, regardless of their names. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD;
- texts of any length are processed without truncation;
- each input row produces one output row, including duplicates and rows with a null `doc_id`;
- when the smallest `doc_id` takes precedence, nulls sort last;
- empty input produces an empty result with the usual schema.
"""
