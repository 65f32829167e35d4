"""Operators that turn web pages, documents and transcripts into training data for language models.

Nothing else in rollcall imports this package. All operators follow these conventions:

- Texts are processed in full and never truncated.
- Only the documented columns are selected, so extra columns are ignored regardless of their names.
- Empty input produces an empty result with the usual output schema.
- Operators that return one row per ID drop rows with a null ID and deduplicate by keeping the row
  with the lexicographically greatest text (``frames.deduplicate_by_key``).
"""
