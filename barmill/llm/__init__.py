"""Operators that prepare a text corpus for training language models.

All operators take a table with ``doc_id`` (an integer) and ``text`` columns, and handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, whatever its length.
- Rows with a null ``doc_id`` are dropped, since they cannot be identified in the output.
- Rows are deduplicated by ``doc_id``. If their texts differ, the lexicographically greatest is kept.
- Other columns are never read, so their names cannot collide. Operators that filter a table pass them through.
- Empty input produces an empty result with the usual schema.
"""
