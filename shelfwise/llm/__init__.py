"""Operators that prepare a text corpus for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
its docstring says otherwise, each operator

- processes every row and the full text, without sampling or truncation;
- treats a null text as empty, and passes a null ``doc_id`` through;
- returns one result per occurrence of a duplicate row, and an empty DataFrame for empty input;
- ignores all other columns, regardless of their names. Operators that return documents preserve
  the input columns exactly.
"""
