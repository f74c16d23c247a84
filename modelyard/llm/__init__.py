"""Operators that turn a raw text corpus into training data for language models.

A documents table has an integer ``doc_id`` column and a string ``text`` column. Unless documented
otherwise, operators on such a table follow these rules:

- Null text is treated as empty, and text is never truncated.
- Each row is evaluated on its own text. A null ``doc_id`` is preserved, and duplicate rows produce
  one result per occurrence.
- Other columns are never read, regardless of their names. Operators that filter or rewrite
  documents pass them through unchanged; all other operators drop them.
- Empty input produces an empty result with the usual output schema.
"""
