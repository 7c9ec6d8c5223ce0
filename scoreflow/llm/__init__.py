"""Operators that turn a table of documents into training data for language models.

Documents have a ``text`` column and an integer ``doc_id``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- each input row produces one output row, so an empty table produces an empty result;
- rows with the same ``doc_id`` and ``text`` get the same result, and null is treated as a regular id;
- other columns pass through, but are overwritten if they share a name with an output column.

Nothing else in the library imports this package.
"""
