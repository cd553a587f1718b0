"""Text corpus preprocessing for language model training. Nothing else in tillbook depends on this.

Operators take DataFrames and read only the columns they specify, usually ``doc_id`` and ``text``.
All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated. A task needs enough memory for its longest text.
- Null IDs are treated like any other ID, and duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Reports drop extra columns and filters pass them through unchanged, so extra columns can have
  any name.
"""
