"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and token files.

Documents have ``doc_id`` and ``text`` columns; pages have ``url`` and ``html``. Unless an operator says otherwise:

- Null text is treated as empty, and input text is never truncated.
- Each input row produces one output row. Duplicate rows are preserved, and IDs may be null or non-unique.
- An operator's output columns replace input columns of the same name. Other columns pass through unchanged.
- Empty input produces an empty result with the usual schema.
"""
