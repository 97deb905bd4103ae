"""Operators that turn a raw text corpus into training data for language models.

All operators take a documents table with an integer `doc_id` and a `text` column, and handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows are deduplicated by `doc_id`, keeping the lexicographically greatest text.
- Rows with a null `doc_id` are ignored, since no result could reference them.
- Other columns are never read, so their names do not matter.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
